"""SQL LIKE patterns taken as written: '%' any run, '_' one character, no escape."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_as_written(value: Column, pattern: Column) -> Column:
    """`value LIKE pattern` where no character of the pattern escapes another.

    Spark's LIKE treats backslash as its escape character, so every backslash
    of the pattern is doubled to make it literal again.
    """
    literal_backslashes = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    return F.like(value, literal_backslashes)


def wildcard_fragments(pattern: Column) -> Column:
    """The literal pieces of a LIKE pattern, split at its wildcards."""
    return F.split(pattern, "[%_]")


def longest_fragment(pattern: Column) -> Column:
    """Longest literal piece of a LIKE pattern ('' when it is all wildcards).

    Any text matching the pattern contains this piece, which makes it a join
    key for candidate generation.
    """
    ranked = F.transform(wildcard_fragments(pattern), lambda f: F.struct(F.length(f).alias("n"), f.alias("f")))
    return F.array_max(ranked)["f"]
