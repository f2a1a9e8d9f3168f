"""The company dimension: listings per feed, merged by feed priority, with market and ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.feeds import PEA_FEED, feed_rank, quote_key
from ticklake.functions.markets import market_alias, market_id
from ticklake.operators.numbering import number_rows
from ticklake.session import checkpoint_dir

COMPANY_COLUMNS = ["id", "symbol", "name", "mid", "pea"]

# So many listings at most are looked up in the memory of each task, by a number each.
LOOKUP_LISTINGS = 2_000_000


def feed_listings(quotes: DataFrame) -> DataFrame:
    """Latest listing of each symbol within each feed.

    The name, time and file of the symbol's last quote in the feed; `kept` is false
    when that name is missing, which removes the symbol from the feed. One
    partial+final aggregate; a hot symbol is combined map-side.
    """
    last = (
        quotes.where(F.col("symbol").isNotNull())
        .groupBy("feed", "symbol")
        .agg(F.max(quote_key(F.col("name").alias("name"))).alias("last"))
    )
    return last.select(
        "feed",
        "symbol",
        F.col("last.name").alias("name"),
        F.col("last.ts").alias("ts"),
        F.col("last.path").alias("path"),
        (F.col("feed") == PEA_FEED).alias("pea"),
        F.col("last.name").isNotNull().alias("kept"),
    )


def latest_in_feed(quotes: DataFrame) -> DataFrame:
    """The quotes that can be the latest of their symbol and feed, with few others: `feed_listings` of both are equal.

    Latest times are small numbers to gather, where whole listings are many and wide if most symbols are in every task.
    Quotes are then picked by a hash of symbol, feed and time, looked up in the memory of each task; a quote that only
    shares its hash comes along. With more than `LOOKUP_LISTINGS` listings all quotes are returned.
    """
    checkpoint_dir(quotes.sparkSession)
    key = F.xxhash64("feed", "symbol", "ts")
    latest = quotes.where(F.col("symbol").isNotNull()).groupBy("feed", "symbol").agg(F.max("ts").alias("ts"))
    keys = latest.select(key.alias("_key")).checkpoint(eager=True)
    if keys.count() > LOOKUP_LISTINGS:
        return quotes
    return quotes.join(F.broadcast(keys), key == F.col("_key"), "left_semi")


def merge_feeds(listings: DataFrame) -> DataFrame:
    """One listing per symbol, from the highest-ranked feed that kept it."""
    best = (
        listings.where(F.col("kept"))
        .groupBy("symbol")
        .agg(F.max(F.struct(feed_rank(F.col("feed")).alias("rank"), F.col("feed"), F.col("name"))).alias("best"))
    )
    return best.select("symbol", F.col("best.feed").alias("feed"), F.col("best.name").alias("name"))


def tag_listings(merged: DataFrame) -> DataFrame:
    """Market id from the symbol prefix and the PEA-PME flag from the winning feed."""
    return merged.select(
        "symbol",
        "name",
        market_id(F.col("symbol")).alias("mid"),
        (F.col("feed") == PEA_FEED).alias("pea"),
    )


def build_companies_from_listings(listings: DataFrame) -> DataFrame:
    """Company dimension from per-feed listings: merged by priority, dense ids in symbol order."""
    tagged = tag_listings(merge_feeds(listings))
    return number_rows(tagged, "symbol").select(*COMPANY_COLUMNS)


def build_companies(quotes: DataFrame) -> DataFrame:
    """Company dimension from quotes: per-feed latest listing, merged by priority, dense ids by symbol."""
    return build_companies_from_listings(feed_listings(quotes))


def companies_per_market(companies: DataFrame) -> DataFrame:
    """Companies and PEA-PME companies per market."""
    return companies.groupBy("mid").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("pea")).alias("pea_companies"),
    ).select("mid", market_alias(F.col("mid")).alias("alias"), "companies", "pea_companies")


def cross_feed_listings(quotes: DataFrame, merged: DataFrame) -> DataFrame:
    """Symbols quoted in two or more feeds, their sorted feeds and the feed whose listing wins."""
    feeds = (
        quotes.where(F.col("symbol").isNotNull())
        .select("symbol", "feed")
        .distinct()
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("feed")).alias("feeds"))
        .where(F.size("feeds") >= 2)
    )
    chosen = merged.select("symbol", F.col("feed").alias("chosen_feed"))
    return feeds.join(chosen, "symbol", "left")


def duplicate_symbol_ids(master: DataFrame) -> DataFrame:
    """Symbols held by two or more rows of the existing company dimension."""
    return (
        master.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count_distinct("name").alias("names"),
        )
        .where(F.size("ids") >= 2)
        .select("symbol", "ids", "names")
    )


def duplicate_ids(companies: DataFrame) -> DataFrame:
    """For each symbol with several ids, the smallest as `kept_id` and the ascending others as `dropped_ids`."""
    held = companies.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.sort_array(F.collect_set("id")).alias("_ids"))
    several = held.where(F.size("_ids") >= 2)
    return several.select("symbol", F.col("_ids")[0].alias("kept_id"), F.expr("slice(_ids, 2, size(_ids) - 1)").alias("dropped_ids"))


def assign_company_ids(companies: DataFrame, master: DataFrame) -> DataFrame:
    """Ids for symbols new to the existing dimension, continuing after its largest id."""
    new = companies.select("symbol").join(master.select("symbol"), "symbol", "left_anti")
    largest = master.agg(F.max("id")).first()[0] or 0
    return number_rows(new, "symbol", start=int(largest) + 1).select("symbol", "id")


def upsert_companies(companies: DataFrame, master: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Existing rows keep their id and take the fresh name, market and flag; new symbols are appended.

    Ids are never renumbered or reused. Rows sharing a symbol all stay.
    """
    fresh = companies.select(
        "symbol",
        F.col("name").alias("_name"),
        F.col("mid").alias("_mid"),
        F.col("pea").alias("_pea"),
        F.lit(True).alias("_built"),
    )
    existing = master.select("id", "symbol", "name", "mid", "pea").join(fresh, "symbol", "left")
    built = F.col("_built").isNotNull()
    updated = existing.select(
        "id",
        "symbol",
        F.when(built, F.col("_name")).otherwise(F.col("name")).alias("name"),
        F.when(built, F.col("_mid")).otherwise(F.col("mid")).alias("mid"),
        F.when(built, F.col("_pea")).otherwise(F.col("pea")).alias("pea"),
    )
    added = new_ids.join(companies.drop("id"), "symbol").select(*COMPANY_COLUMNS)
    return updated.select(*COMPANY_COLUMNS).unionByName(added)


def company_changes(companies: DataFrame, master: DataFrame) -> DataFrame:
    """What a load of `companies` would change in the existing dimension, one row a symbol of either.

    `status` is 'new', 'duplicate' (held by several existing rows), 'gone', 'changed' (name, market or flag differ,
    two NULLs being equal) or 'same', the first that applies.
    """
    facts = F.struct("name", "mid", "pea")
    held = master.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count("*").alias("_rows"), F.min_by(facts, "id").alias("_old"))
    both = held.join(companies.select("symbol", facts.alias("_new")), "symbol", "full_outer")
    status = (
        F.when(F.col("_rows").isNull(), "new")
        .when(F.col("_rows") > 1, "duplicate")
        .when(F.col("_new").isNull(), "gone")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
        .otherwise("same")
    )
    return both.select("symbol", status.alias("status"), F.col("_old.name").alias("old_name"), F.col("_new.name").alias("new_name"))


def list_companies(companies: DataFrame) -> DataFrame:
    """All company names for selection, duplicates kept; the smallest id is the default choice."""
    smallest = companies.agg(F.min("id")).first()[0]
    return companies.select("id", "name", (F.col("id") == F.lit(smallest)).alias("is_default"))
