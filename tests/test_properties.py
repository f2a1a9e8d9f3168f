"""Properties that hold whatever the data: bar ranges, partition independence, exact sketches."""

from pyspark.sql import functions as F

from ticklake import jobs
from ticklake.operators import bars, companies
from ticklake.sources.snapshots import read_snapshots


def test_open_and_close_within_range(spark, small):
    traded = jobs.traded_bars(spark, small)
    bad = traded.where(
        F.col("open").isNotNull()
        & ((F.col("open") < F.col("low")) | (F.col("open") > F.col("high")) | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")))
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    quotes = jobs.read_snapshots(spark, small)
    shuffled = quotes.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a = bars.day_aggregates(quotes).collect()
    b = bars.day_aggregates(shuffled).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    ca = companies.build_companies(quotes).collect()
    cb = companies.build_companies(shuffled).collect()
    assert sorted(map(tuple, ca)) == sorted(map(tuple, cb))


def test_dense_ids_are_one_to_n_in_symbol_order(spark, small):
    built = jobs.build_companies(spark, small).orderBy("symbol").collect()
    assert [r.id for r in built] == list(range(1, len(built) + 1))


def test_approx_coverage_within_five_percent(spark, small):
    exact = {(r.feed, r.day): r.symbols for r in jobs.feed_day_coverage(spark, small).collect()}
    approx = {(r.feed, r.day): r.symbols_est for r in jobs.approx_feed_coverage(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_sql_query_binds_parameters(spark, small):
    from ticklake.plans.dashboard import sql_query

    df = spark.createDataFrame([("O'Brien", 1)], "name string, id int")
    got = sql_query(spark, {"people": df}, "SELECT id FROM people WHERE name = :name", {"name": "O'Brien"})
    assert [r.id for r in got.collect()] == [1]
    hours = jobs.sql_query(spark, small).collect()
    assert hours and all(9 <= row.hour <= 17 and row.ticks > 0 and row.volume > 0 for row in hours)
