"""Price text to number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cleaned price must be a plain decimal number, optionally signed, with an
# optional exponent. `\z` anchors at the true end of the text (Java's `$`
# would also accept a trailing newline).
PRICE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_price_text(last: Column) -> Column:
    """Cut at the first '(' (drops the (c) and (s) markers), then delete ASCII spaces."""
    return F.replace(F.substring_index(last, "(", 1), F.lit(" "), F.lit(""))


def clean_price(last: Column) -> Column:
    """Numeric price of a quote's text, or NULL when the text is not a number.

    '12.5(c)' and '12.5 (s)' give 12.5, '1 234.50' gives 1234.5, while
    '12,5', 'n/a', 'nan', 'inf' and '' give NULL.
    """
    stripped = strip_price_text(last)
    return F.when(stripped.rlike(PRICE_PATTERN), stripped.try_cast("double"))
