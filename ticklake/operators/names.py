"""Company names: renames, names shared by several companies, and groups of linked listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.feeds import quote_key
from ticklake.functions.names import name_normal_form
from ticklake.session import checkpoint_dir


def symbol_name_spans(quotes: DataFrame) -> DataFrame:
    """Per symbol and name as stored: first and last time seen, quote count, and last order key.

    Reduces the quotes to distinct (symbol, name) pairs before any Python runs.
    """
    named = quotes.where(F.col("symbol").isNotNull() & F.col("name").isNotNull())
    return named.groupBy("symbol", "name").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("quotes"),
        F.max(quote_key()).alias("last_key"),
    )


def _normalized_spans(quotes: DataFrame) -> DataFrame:
    spans = symbol_name_spans(quotes)
    return spans.withColumn("nform", name_normal_form(F.col("name")))


def rename_history(quotes: DataFrame) -> DataFrame:
    """For each renamed symbol, each normal-form name with its first and last time seen and quotes."""
    per_form = (
        _normalized_spans(quotes)
        .groupBy("symbol", "nform")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("quotes").alias("quotes"),
        )
    )
    renamed = per_form.groupBy("symbol").agg(F.count(F.lit(1)).alias("_forms")).where(F.col("_forms") >= 2)
    return per_form.join(renamed.select("symbol"), "symbol", "left_semi").select(
        "symbol", F.col("nform").alias("name"), "first_ts", "last_ts", F.col("quotes").cast("long").alias("quotes")
    )


def audit_renames(quotes: DataFrame) -> DataFrame:
    """Symbols whose names show two or more normal forms, with the normal form of the latest name.

    Case, padding and accent encoding alone are not renames.
    """
    spans = _normalized_spans(quotes)
    per_symbol = spans.groupBy("symbol").agg(
        F.count_distinct("nform").alias("names"),
        F.max(F.struct(F.col("last_key"), F.col("name"), F.col("nform"))).alias("_latest"),
    )
    return per_symbol.where(F.col("names") >= 2).select(
        "symbol", F.col("names").cast("long").alias("names"), F.col("_latest.nform").alias("latest_name")
    )


def shared_names(companies: DataFrame) -> DataFrame:
    """Names (as stored) carried by two or more companies, with their ascending ids."""
    return (
        companies.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") >= 2)
        .select("name", F.size("ids").cast("long").alias("companies"), "ids")
    )


def name_links(quotes: DataFrame) -> DataFrame:
    """Distinct (symbol, normal-form name) edges of the symbol-name graph."""
    return _normalized_spans(quotes).select("symbol", "nform").distinct()


def name_groups(quotes: DataFrame) -> DataFrame:
    """Groups of symbols linked, transitively, by quotes carrying names of the same normal form.

    Connected components of the bipartite symbol-name graph by min-label
    propagation: every symbol starts labelled with itself; each round a name
    takes the smallest label of its symbols, a symbol the smallest label of
    its names, and then the label of its label (pointer jumping, which
    shortens long chains). Every step is a grouped aggregate or an equi-join
    over the edge list, so no group is gathered in one task. Labels are
    checkpointed each round to cut the lineage, and the loop ends when no
    label changes; the label is then the group's smallest symbol.
    """
    checkpoint_dir(quotes.sparkSession)
    edges = name_links(quotes).checkpoint(eager=True)
    labels = edges.select("symbol").distinct().withColumn("label", F.col("symbol")).checkpoint(eager=True)
    while True:
        name_labels = edges.join(labels, "symbol").groupBy("nform").agg(F.min("label").alias("nlabel"))
        offered = edges.join(name_labels, "nform").groupBy("symbol").agg(F.min("nlabel").alias("offer"))
        stepped = labels.join(offered, "symbol", "left").select(
            "symbol", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old")
        )
        parents = stepped.select(F.col("symbol").alias("label"), F.col("label").alias("_parent"))
        jumped = (
            stepped.join(parents, "label", "left")
            .select("symbol", F.least("label", F.coalesce("_parent", "label")).alias("label"), "_old")
            .checkpoint(eager=True)
        )
        moved = jumped.where(F.col("label") < F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return labels.join(sizes, "label").select("symbol", F.col("label").alias("group_id"), F.col("size").cast("long"))
