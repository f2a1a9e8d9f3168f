"""Price parsing agrees with a direct reading of the rule on arbitrary text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklake.functions.prices import clean_price

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def rule(text):
    if text is None:
        return None
    stripped = text.split("(", 1)[0].replace(" ", "")
    return float(stripped) if NUMBER.fullmatch(stripped) else None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 .,+-eE()csnaif\n ", max_size=12),
    st.from_regex(r"[0-9]{1,4}( [0-9]{3})?([.][0-9]{1,4})? ?(\((c|s)\))?", fullmatch=True),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_clean_price_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "last string")
    got = [r[0] for r in df.select(clean_price(F.col("last"))).collect()]
    assert got == [rule(v) for v in values]
