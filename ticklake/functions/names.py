"""Company-name normal form used to tell renames from spelling noise."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc_strip_upper(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().upper(),
        na_action="ignore",
    )


def name_normal_form(name: Column) -> Column:
    """Unicode NFC form, trimmed of surrounding white space, in upper case.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched
    pandas UDF. Callers apply it after reducing quotes to distinct names.
    """
    return _nfc_strip_upper(name)
