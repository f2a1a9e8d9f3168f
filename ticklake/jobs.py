"""Jobs over a folder of input tables: one `(spark, folder) -> DataFrame` function per query.

The folder holds the drop-folder listing `snapshot_files`, the decoded rows
`snapshot_quotes`, the earlier load's ledger `file_done` and dimension
`company_master`, the users' `search_terms` and the raw files `snapshot_contents`, as Parquet. Each job reads
only the tables it needs and returns a lazy DataFrame, except the loads, which
write the warehouse and return their row counts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.markets import market_alias, market_id
from ticklake.operators import bars as bar_ops
from ticklake.operators import companies as company_ops
from ticklake.operators import files as file_ops
from ticklake.operators import indicators, lookup, movements, names, quality, symbols
from ticklake.operators import ticks as tick_ops
from ticklake.plans import dashboard, warehouse
from ticklake.sources import manifest as manifest_ops
from ticklake.sources import decoder, tables
from ticklake.session import scratch_path
from ticklake.sources.snapshots import read_snapshots as join_snapshots
from ticklake.sources.snapshots import stamp_snapshots

# Dashboard selections of the packaged queries.
CANDLE_NAMES = ["VALEXIA", "NORDANE GROUPE", "BRUGEVA"]
CANDLE_MARKETS = ["paris", "bruxelle"]
CANDLE_START, CANDLE_END = "2021-01-01", "2021-12-31"
HISTORY_NAMES = ["VALEXIA"]
HISTORY_MARKETS = ["paris"]
RANGE_NAMES = ["NORDANE GROUPE", "MONTÉRIA"]
RANGE_START, RANGE_END = "2022-03-01", "2022-03-31"


# -- sources ---------------------------------------------------------------------------------

def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ops.snapshot_manifest(tables.snapshot_files(spark, folder))


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return join_snapshots(snapshot_manifest(spark, folder), tables.snapshot_quotes(spark, folder))


def _stored_quotes(spark: SparkSession, folder: str) -> warehouse.Warehouse:
    """A fresh warehouse in the shared folder that holds the quotes, for jobs that read them several times."""
    wh = warehouse.Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.write_quotes(stamp_snapshots(snapshot_manifest(spark, folder), tables.snapshot_quotes(spark, folder)), warehouse.FIRST_LOAD)
    return wh


def boundary_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.boundary_snapshots(snapshot_manifest(spark, folder))


def audit_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ops.audit_timestamps(tables.snapshot_files(spark, folder))


def companies(spark: SparkSession, folder: str) -> DataFrame:
    return company_ops.build_companies(read_snapshots(spark, folder))


def decode_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the raw files into a table in the shared folder, beside a table of those that can't be decoded."""
    return warehouse.store_decoded_files(tables.snapshot_contents(spark, folder), scratch_path(spark, "drop"))


def undecodable_files(spark: SparkSession, folder: str) -> DataFrame:
    return decoder.undecodable_files(decoder.decode_files(tables.snapshot_contents(spark, folder)))


# -- prices, ticks and bars ------------------------------------------------------------------

def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    return tick_ops.clean_prices(read_snapshots(spark, folder))


def build_ticks(spark: SparkSession, folder: str) -> DataFrame:
    quotes = read_snapshots(spark, folder)
    return tick_ops.build_ticks(quotes, company_ops.build_companies(quotes))


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    quotes = read_snapshots(spark, folder)
    return bar_ops.daily_bars(quotes, company_ops.build_companies(quotes))


def _traded_bars_and_companies(spark: SparkSession, folder: str):
    quotes = read_snapshots(spark, folder)
    built = company_ops.build_companies(quotes)
    return bar_ops.traded_bars(bar_ops.daily_bars(quotes, built)), built


def traded_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _traded_bars_and_companies(spark, folder)[0]


def attach_company_id(spark: SparkSession, folder: str) -> DataFrame:
    quotes = read_snapshots(spark, folder)
    return tick_ops.attach_master_id(quotes, tables.company_master(spark, folder)).select("path", "ts", "symbol", "cid")


def orphan_ticks(spark: SparkSession, folder: str) -> DataFrame:
    quotes = read_snapshots(spark, folder)
    return tick_ops.orphan_ticks(quotes, company_ops.build_companies(quotes))


def assign_market(spark: SparkSession, folder: str) -> DataFrame:
    listed = read_snapshots(spark, folder).where(F.col("symbol").isNotNull()).select("symbol").distinct()
    mid = market_id(F.col("symbol"))
    return listed.select("symbol", mid.alias("mid"), market_alias(mid).alias("alias"))


def join_listing(spark: SparkSession, folder: str) -> DataFrame:
    bars, built = _traded_bars_and_companies(spark, folder)
    return bar_ops.join_listing(bars, built)


def bar_sanity(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.bar_sanity(traded_bars(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return movements.top_movers(*_traded_bars_and_companies(spark, folder))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    return movements.market_index(*_traded_bars_and_companies(spark, folder))


def volume_kind(spark: SparkSession, folder: str) -> DataFrame:
    return movements.volume_kind(read_snapshots(spark, folder))


# -- companies -------------------------------------------------------------------------------

def build_companies(spark: SparkSession, folder: str) -> DataFrame:
    return companies(spark, folder)


def latest_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return symbols.latest_per_symbol(read_snapshots(spark, folder))


def feed_listings(spark: SparkSession, folder: str) -> DataFrame:
    listings = company_ops.feed_listings(read_snapshots(spark, folder))
    return listings.select("feed", "symbol", "name", "ts", "pea", "kept")


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return company_ops.merge_feeds(company_ops.feed_listings(read_snapshots(spark, folder)))


def companies_from_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    quotes = read_snapshots(spark, folder)
    kept = file_ops.boundary_snapshots(snapshot_manifest(spark, folder)).select("path")
    return company_ops.build_companies(quotes.join(kept, "path", "left_semi"))


def companies_per_market(spark: SparkSession, folder: str) -> DataFrame:
    return company_ops.companies_per_market(companies(spark, folder))


def cross_feed_listings(spark: SparkSession, folder: str) -> DataFrame:
    quotes = read_snapshots(spark, folder)
    merged = company_ops.merge_feeds(company_ops.feed_listings(quotes))
    return company_ops.cross_feed_listings(quotes, merged)


def propagate_pea(spark: SparkSession, folder: str) -> DataFrame:
    return symbols.propagate_pea(read_snapshots(spark, folder))


def propagate_name(spark: SparkSession, folder: str) -> DataFrame:
    return symbols.propagate_name(read_snapshots(spark, folder))


def assign_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    return company_ops.assign_company_ids(companies(spark, folder), tables.company_master(spark, folder))


def upsert_companies(spark: SparkSession, folder: str) -> DataFrame:
    built = companies(spark, folder)
    master = tables.company_master(spark, folder)
    return company_ops.upsert_companies(built, master, company_ops.assign_company_ids(built, master))


def duplicate_symbol_ids(spark: SparkSession, folder: str) -> DataFrame:
    return company_ops.duplicate_symbol_ids(tables.company_master(spark, folder))


def company_changes(spark: SparkSession, folder: str) -> DataFrame:
    return company_ops.company_changes(companies(spark, folder), tables.company_master(spark, folder))


def merge_duplicate_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the existing dimension with the ticks and bars it labels, and merges companies that it holds twice."""
    wh = _stored_quotes(spark, folder)
    warehouse.load_under_dimension(wh, wh.quotes(warehouse.FIRST_LOAD), tables.company_master(spark, folder))
    return warehouse.merge_duplicate_companies(wh)


def list_companies(spark: SparkSession, folder: str) -> DataFrame:
    return company_ops.list_companies(companies(spark, folder))


def shared_names(spark: SparkSession, folder: str) -> DataFrame:
    return names.shared_names(companies(spark, folder))


def name_groups(spark: SparkSession, folder: str) -> DataFrame:
    return names.name_groups(read_snapshots(spark, folder))


# -- indicators and dashboard ----------------------------------------------------------------

def _company_bars(spark: SparkSession, folder: str) -> DataFrame:
    bars = traded_bars(spark, folder)
    return bars.where(F.col("cid").isNotNull()).select("cid", "date", "close")


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.moving_average(_company_bars(spark, folder))


def moving_stddev(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.moving_stddev(_company_bars(spark, folder))


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.bollinger_bands(_company_bars(spark, folder))


def backtest_bands(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.backtest_bands(bollinger_bands(spark, folder))


def _quotes_of(spark: SparkSession, folder: str, chosen: DataFrame) -> DataFrame:
    """Quotes of the chosen companies only, picked before rows meet their files."""
    rows = tables.snapshot_quotes(spark, folder).join(chosen.select("symbol"), "symbol", "left_semi")
    return join_snapshots(snapshot_manifest(spark, folder), rows)


def _chosen_bars(spark: SparkSession, folder: str, names: list[str], markets: list[str]):
    built = companies(spark, folder)
    quotes = _quotes_of(spark, folder, dashboard.choose_companies(built, names, markets))
    return bar_ops.traded_bars(bar_ops.daily_bars(quotes, built)), built


def candles(spark: SparkSession, folder: str) -> DataFrame:
    bars, built = _chosen_bars(spark, folder, CANDLE_NAMES, CANDLE_MARKETS)
    rows = dashboard.candles(bars, built, CANDLE_NAMES, CANDLE_MARKETS, CANDLE_START, CANDLE_END)
    return dashboard.order_series(rows)


def candles_all(spark: SparkSession, folder: str) -> DataFrame:
    bars, built = _traded_bars_and_companies(spark, folder)
    return dashboard.candles_all(bars, built)


def volume_series(spark: SparkSession, folder: str) -> DataFrame:
    bars, built = _chosen_bars(spark, folder, CANDLE_NAMES, CANDLE_MARKETS)
    rows = dashboard.candles(bars, built, CANDLE_NAMES, CANDLE_MARKETS, CANDLE_START, CANDLE_END)
    return dashboard.volume_series(rows)


def _chosen_ticks(spark: SparkSession, folder: str, names: list[str], markets: list[str]):
    built = companies(spark, folder)
    quotes = _quotes_of(spark, folder, dashboard.choose_companies(built, names, markets))
    return tick_ops.build_ticks(quotes, built), built


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    ticks, built = _chosen_ticks(spark, folder, HISTORY_NAMES, HISTORY_MARKETS)
    return dashboard.price_history(ticks, built, HISTORY_NAMES, HISTORY_MARKETS).select("date", "value", "name")


def price_history_range(spark: SparkSession, folder: str) -> DataFrame:
    ticks, built = _chosen_ticks(spark, folder, RANGE_NAMES, [])
    return dashboard.price_history(ticks, built, RANGE_NAMES, [], RANGE_START, RANGE_END)


# -- lookup ----------------------------------------------------------------------------------

def resolve_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.resolve_symbols(tables.search_terms(spark, folder), tables.company_master(spark, folder))


def search_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.search_symbols(tables.search_terms(spark, folder), tables.company_master(spark, folder))


def known_companies(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.known_companies(read_snapshots(spark, folder), tables.company_master(spark, folder))


# -- files and ledger ------------------------------------------------------------------------

def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.pending_files(snapshot_manifest(spark, folder), tables.file_done(spark, folder))


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.unreadable_files(snapshot_manifest(spark, folder), tables.snapshot_quotes(spark, folder))


def update_ledger(spark: SparkSession, folder: str) -> DataFrame:
    ledger = tables.file_done(spark, folder)
    pending = file_ops.pending_files(snapshot_manifest(spark, folder), ledger)
    return file_ops.update_ledger(ledger, pending, tables.snapshot_quotes(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.late_files(snapshot_manifest(spark, folder))


def affected_days(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.affected_days(snapshot_manifest(spark, folder), tables.file_done(spark, folder))


def feed_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.feed_day_coverage(snapshot_manifest(spark, folder), read_snapshots(spark, folder))


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.approx_feed_coverage(snapshot_manifest(spark, folder), read_snapshots(spark, folder))


# -- quality ---------------------------------------------------------------------------------

def audit_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_nulls(read_snapshots(spark, folder))


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drop_null_rows(read_snapshots(spark, folder))


def audit_renames(spark: SparkSession, folder: str) -> DataFrame:
    return names.audit_renames(read_snapshots(spark, folder))


def rename_history(spark: SparkSession, folder: str) -> DataFrame:
    return names.rename_history(read_snapshots(spark, folder))


def audit_symbol_index(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_symbol_index(read_snapshots(spark, folder))


def audit_prices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_prices(read_snapshots(spark, folder))


def audit_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_volumes(read_snapshots(spark, folder))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_names(read_snapshots(spark, folder))


def audit_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_symbols(read_snapshots(spark, folder))


def dedup_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedup_quotes(read_snapshots(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.snapshot_files(spark, folder)
    manifest = manifest_ops.snapshot_manifest(files)
    quotes = join_snapshots(manifest, tables.snapshot_quotes(spark, folder))
    return quality.quality_report(
        manifest_ops.audit_timestamps(files),
        file_ops.unreadable_files(manifest, tables.snapshot_quotes(spark, folder)),
        quotes,
        names.audit_renames(quotes),
    )


def quarantine_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes accepted and rejected quotes apart in the shared folder; all of them with their reason."""
    wh = warehouse.Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.write_checked_quotes(read_snapshots(spark, folder))
    return wh.checked_quotes().select("path", "ts", "symbol", "last", "volume", "reason")


def clean_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned quotes and what each rule did to the shared folder; the cleaned quotes."""
    wh = _stored_quotes(spark, folder)
    wh.write_clean_quotes(wh.quotes(warehouse.FIRST_LOAD))
    return wh.clean_quotes()


# -- warehouse loads -------------------------------------------------------------------------

def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every listed snapshot into a fresh warehouse in the shared folder; rows per table."""
    root = scratch_path(spark, "warehouse")
    return warehouse.load_warehouse(tables.snapshot_files(spark, folder), tables.snapshot_quotes(spark, folder), root)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the files the earlier load's ledger lacks, over its company dimension; rebuilt bars."""
    root = scratch_path(spark, "warehouse")
    return warehouse.incremental_load(
        tables.snapshot_files(spark, folder),
        tables.snapshot_quotes(spark, folder),
        tables.file_done(spark, folder),
        tables.company_master(spark, folder),
        root,
    )


def load_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fills a fresh warehouse by a load for each year in which files landed; the stored bars."""
    root = scratch_path(spark, "warehouse")
    return warehouse.load_by_landing_year(tables.snapshot_files(spark, folder), tables.snapshot_quotes(spark, folder), root)


def _finished_load(spark: SparkSession, folder: str) -> warehouse.Warehouse:
    root = scratch_path(spark, "warehouse")
    warehouse.load_warehouse(tables.snapshot_files(spark, folder), tables.snapshot_quotes(spark, folder), root)
    return warehouse.Warehouse(spark, root)


def load_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Runs a whole load; the time and rows of each of its phases."""
    return _finished_load(spark, folder).load_timings()


# -- reports on the stored tables --------------------------------------------------------------

def performance_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = _finished_load(spark, folder)
    return movements.yearly_performance(wh.daystocks(), wh.companies())


# Ticks, companies, volume and turnover of each market by clock hour.
TRADING_HOURS = """
WITH hours AS (
    SELECT alias, hour(date) AS hour, count(*) AS ticks, count(DISTINCT cid) AS companies,
           sum(volume) AS volume, sum(value * volume) AS turnover
    FROM stocks JOIN companies ON companies.id = cid JOIN markets ON markets.id = mid
    GROUP BY alias, hour(date)
)
SELECT *, row_number() OVER (PARTITION BY alias ORDER BY volume DESC, hour) = 1 AS busiest FROM hours
"""


def trading_hours(spark: SparkSession, folder: str) -> DataFrame:
    return _finished_load(spark, folder).sql(TRADING_HOURS)


# An ad-hoc query with a bound parameter: ticks and volume of each market by hour since a day.
EXAMPLE_SQL = """
SELECT alias AS market, hour(date) AS hour, count(*) AS ticks, sum(volume) AS volume
FROM stocks JOIN companies ON companies.id = cid JOIN markets ON markets.id = mid
WHERE day >= :since
GROUP BY alias, hour(date)
"""
EXAMPLE_ARGS = {"since": date(2021, 1, 1)}


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the example ad-hoc SQL over the tables of a finished load."""
    return _finished_load(spark, folder).sql(EXAMPLE_SQL, EXAMPLE_ARGS)
