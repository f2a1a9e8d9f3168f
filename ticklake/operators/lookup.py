"""Symbol search: resolve typed terms to company ids through five match tiers.

Matching a term against every company is a theta join (terms x companies).
Instead, each company symbol is indexed by its short substrings ("grams",
of the symbol and of its lower case form), and each term is keyed by the
start of its longest literal piece. Any symbol matching the term in any tier
contains that piece, so an equi-join on the key yields every candidate; the
exact LIKE tests then run on the candidates only. Terms are deduplicated
before the join and the per-term answers joined back to the requests.

Terms that equal a symbol and need no list of ids are settled before that by a
plain join, so the usual search for a full symbol meets no other candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.patterns import like_as_written, longest_fragment

GRAM_LENGTH = 6  # longest indexed substring; longer pieces are keyed by their first GRAM_LENGTH characters
TIERS = 5


def symbol_grams(master: DataFrame) -> DataFrame:
    """(id, symbol, gram) for every substring of up to GRAM_LENGTH characters of each symbol.

    Grams come from the symbol as stored and from its lower case form; the
    empty gram is included so that all-wildcard terms find every symbol.
    """
    symbols = master.where(F.col("symbol").isNotNull()).select("id", "symbol")
    forms = F.array_distinct(F.array(F.col("symbol"), F.lower("symbol")))
    lengths = F.sequence(F.lit(0), F.lit(GRAM_LENGTH))

    def grams_of(form: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1)))
        return F.flatten(F.transform(starts, lambda p: F.transform(lengths, lambda n: form.substr(p, n))))

    grams = F.array_distinct(F.flatten(F.transform(forms, grams_of)))
    return symbols.select("id", "symbol", F.explode(grams).alias("gram"))


def term_keys(terms: DataFrame) -> DataFrame:
    """(term, gram) join keys of each distinct term: its longest literal piece, as typed and lower-cased."""
    term = F.col("term")
    keys = F.array_distinct(
        F.array(
            F.substring(longest_fragment(term), 1, GRAM_LENGTH),
            F.substring(longest_fragment(F.lower(term)), 1, GRAM_LENGTH),
        )
    )
    return terms.select("term", F.explode(keys).alias("gram"))


def tier_tests(term: Column, symbol: Column) -> list:
    """The five match tests, in tier order."""
    return [
        symbol == term,
        like_as_written(F.lower(symbol), F.lower(term)),
        like_as_written(symbol, F.concat(term, F.lit("%"))),
        like_as_written(symbol, F.concat(F.lit("%"), term, F.lit("%"))),
        like_as_written(F.lower(symbol), F.lower(F.concat(F.lit("%"), term, F.lit("%")))),
    ]


def candidate_hits(terms: DataFrame, master: DataFrame) -> DataFrame:
    """(term, id, t1..t5): each company row that matches a distinct term in at least one tier."""
    pairs = term_keys(terms).join(symbol_grams(master), "gram").select("term", "id", "symbol").distinct()
    tests = tier_tests(F.col("term"), F.col("symbol"))
    flagged = pairs.select("term", "id", *[t.alias(f"t{k}") for k, t in enumerate(tests, start=1)])
    return flagged.where(F.col("t5") | F.col("t1") | F.col("t2") | F.col("t3") | F.col("t4"))


def term_tier_counts(hits: DataFrame) -> DataFrame:
    """Per term and tier: hit count and smallest id."""
    aggs = []
    for k in range(1, TIERS + 1):
        aggs += [F.count_if(F.col(f"t{k}")).alias(f"h{k}"), F.min(F.when(F.col(f"t{k}"), F.col("id"))).alias(f"m{k}")]
    return hits.groupBy("term").agg(*aggs)


def exact_counts(terms: DataFrame, master: DataFrame) -> DataFrame:
    """Hit count and smallest id of the first tier, for each term that equals a symbol."""
    companies = master.select(F.col("symbol").alias("term"), "id")
    return companies.join(terms.select("term"), "term", "left_semi").groupBy("term").agg(
        F.count("*").alias("h1"), F.min("id").alias("m1")
    )


def search_symbols(terms: DataFrame, master: DataFrame) -> DataFrame:
    """Per distinct term: ascending ids of all companies whose symbol contains it, ignoring case."""
    distinct_terms = terms.where(F.col("term").isNotNull()).select("term").distinct()
    hits = candidate_hits(distinct_terms, master).where(F.col("t5"))
    ids = hits.groupBy("term").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    joined = distinct_terms.join(ids, "term", "left")
    ids_col = F.coalesce(F.col("ids"), F.array().cast("array<bigint>"))
    return joined.select("term", F.size(ids_col).cast("long").alias("hits"), ids_col.alias("ids"))


def resolve_symbols(requests: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve each search request to a company id (getmax 1) or to a short list of ids (getmax > 1).

    With getmax 1 the first tier with a hit decides; `strict` stops after
    tier 1. With getmax > 1 only tier 5 runs. One hit gives its id, otherwise
    0; `ids` lists the hits when there is one, or more but fewer than getmax.
    """
    reqs = requests.select(
        "request_id",
        "term",
        F.coalesce(F.col("strict"), F.lit(False)).alias("strict"),
        F.col("getmax").cast("long").alias("getmax"),
    )
    distinct_terms = reqs.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.max("getmax").alias("_most"), F.min("strict").alias("_strict")
    )
    equal = exact_counts(distinct_terms, master)
    needs_list = F.coalesce(F.col("_most") > 1, F.lit(False))
    settled = ~needs_list & (F.col("_strict") | F.col("h1").isNotNull())
    answered = distinct_terms.join(equal, "term", "left").withColumn("_settled", settled)
    hits = candidate_hits(answered.where("NOT _settled").select("term"), master)
    counts = term_tier_counts(hits).unionByName(
        answered.where("_settled AND h1 IS NOT NULL").select("term", "h1", "m1"), allowMissingColumns=True
    )
    # Lists are only needed below a request's getmax: collect them only for
    # terms with fewer tier-5 hits than the largest getmax asked, so no term
    # gathers an unbounded list.
    listable = counts.select("term", "h5").join(distinct_terms, "term").where(F.col("h5") < F.col("_most"))
    lists = (
        hits.where(F.col("t5"))
        .join(listable.select("term"), "term", "left_semi")
        .groupBy("term")
        .agg(F.sort_array(F.collect_list("id")).alias("ids5"))
    )
    per_term = counts.join(lists, "term", "left")
    joined = reqs.join(per_term, "term", "left")

    h = [F.coalesce(F.col(f"h{k}"), F.lit(0)) for k in range(1, TIERS + 1)]
    m = [F.col(f"m{k}") for k in range(1, TIERS + 1)]
    empty = F.array().cast("array<bigint>")

    # getmax 1: first tier with a hit (tier 1 only when strict).
    first_tier = F.when(h[0] > 0, F.lit(1))
    for k in range(2, TIERS + 1):
        first_tier = first_tier.when(~F.col("strict") & (h[k - 1] > 0), F.lit(k))
    single_hits = F.coalesce(*[F.when(first_tier == k, h[k - 1]) for k in range(1, TIERS + 1)], F.lit(0))
    single_min = F.coalesce(*[F.when(first_tier == k, m[k - 1]) for k in range(1, TIERS + 1)])

    many = F.col("getmax") > 1
    tier = F.when(F.col("term").isNull(), F.lit(None)).when(many, F.when(h[4] > 0, F.lit(5))).otherwise(first_tier)
    hits_out = F.when(F.col("term").isNull(), F.lit(0)).when(many, h[4]).otherwise(single_hits)
    min_out = F.when(many, m[4]).otherwise(single_min)
    listed = (hits_out == 1) | ((hits_out > 1) & (hits_out < F.col("getmax")))
    ids_many = F.coalesce(F.col("ids5"), empty)
    ids_out = F.when(F.col("term").isNull() | ~listed, empty).when(many, ids_many).otherwise(F.array(min_out.cast("long")))
    return joined.select(
        "request_id",
        tier.cast("int").alias("tier"),
        hits_out.cast("long").alias("hits"),
        F.when(hits_out == 1, min_out).otherwise(F.lit(0)).cast("long").alias("id"),
        ids_out.alias("ids"),
    )


def known_companies(quotes: DataFrame, master: DataFrame) -> DataFrame:
    """Whether each quoted symbol resolves to exactly one company of an existing dimension.

    The symbol is used as a search term (getmax 1, not strict), so '_' in it
    acts as a wildcard, as it would in a typed search.
    """
    symbols = quotes.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    as_requests = symbols.select(
        F.col("symbol").alias("term"),
        F.col("symbol").alias("request_id"),
        F.lit(False).alias("strict"),
        F.lit(1).alias("getmax"),
    )
    resolved = resolve_symbols(as_requests, master)
    return resolved.select(F.col("request_id").alias("symbol"), "id", (F.col("id") != 0).alias("known"))
