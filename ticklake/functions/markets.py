"""Market dimension and the symbol-prefix rule that assigns a market."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas

# The fixed market dimension: (id, name, alias).
MARKETS = [
    (1, "NYSE Euronext", "euronx"),
    (2, "London Stock Exchange", "lse"),
    (3, "Bourse Italienne", "milano"),
    (4, "Bourse Allemande", "dbx"),
    (5, "Bourse Espagnole", "mercados"),
    (6, "Amsterdam", "amsterdam"),
    (7, "Paris compartiment A", "compA"),
    (8, "Paris compartiment B", "compB"),
    (9, "Bourse Allemande", "xetra"),
    (10, "Bruxelle", "bruxelle"),
    (11, "Paris", "paris"),
]

BRUSSELS, AMSTERDAM, PARIS = 10, 6, 11


def markets_dim(spark: SparkSession) -> DataFrame:
    """The 11-row market dimension as a DataFrame (a fixed, broadcastable relation)."""
    return spark.createDataFrame(MARKETS, schemas.MARKETS)


def market_id(symbol: Column) -> Column:
    """Market id from a literal, case-sensitive symbol prefix.

    'FF11_' is Brussels, '1rA' Amsterdam, anything else Paris. `startswith`
    is a literal test, unlike LIKE where '_' would be a wildcard.
    """
    return (
        F.when(symbol.startswith("FF11_"), F.lit(BRUSSELS))
        .when(symbol.startswith("1rA"), F.lit(AMSTERDAM))
        .otherwise(F.lit(PARIS))
        .cast("int")
    )


def market_alias(mid: Column) -> Column:
    """Alias of a market id, looked up in the fixed dimension (NULL when unknown)."""
    pairs = []
    for mid_value, _, alias in MARKETS:
        pairs += [F.lit(mid_value), F.lit(alias)]
    return F.element_at(F.create_map(*pairs), mid)
