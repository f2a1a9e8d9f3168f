"""The stored warehouse and the loads that fill it.

Layout under one root folder (any Hadoop-compatible URI):

- `companies/version=N/`: the company dimension. A replacement is written as
  a new version and then published by adding its number to `companies_current`.
  Readers take the highest number, so they see the old or the new table, never a mix.
- `quotes/load=N/`: the quotes that each load read, in the order of its input, with their `day`.
- `stocks/day=YYYY-MM-DD/`: ticks, partitioned by calendar day.
- `daystocks/month=YYYY-MM/`: daily bars, partitioned by month.
- `file_done/load=N/`: the ledger of loaded files, by load and always written after the
  data. Quotes of a load that isn't in it don't count, so a stopped load is written anew.
- `feed_listings/`: each feed's latest listing per symbol, kept so a later
  load can merge companies without rereading old quotes.
- `checked_quotes/rejected=false|true/`: accepted quotes, and the quarantine.
- `clean_quotes/`, `cleaning_report/`: cleaned quotes, and how many each rule dropped or changed.
- `load_timings/`: time and rows of each phase of every whole load.

Partitions are replaced with dynamic partition overwrite, so redoing a day
or a month replaces it whole and never appends a second copy; a rerun of any
load leaves the tables as one run does.
"""

import logging
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType
from pyspark.sql.utils import AnalysisException

from ticklake import schemas
from ticklake.functions.markets import markets_dim
from ticklake.operators import bars as bar_ops
from ticklake.operators import companies as company_ops
from ticklake.operators import files as file_ops
from ticklake.operators import ticks as tick_ops
from ticklake.operators.cleaning import DROP_REASONS, effects, judge_quotes, without_repeats
from ticklake.operators.quality import reject_reason
from ticklake.plans.dashboard import sql_query
from ticklake.session import checkpoint_dir, session_like
from ticklake.sources.decoder import DECODED_KIND, decode_files, decoded_rows, undecodable_files
from ticklake.sources.dropfolder import list_drop_folder, read_drop_folder
from ticklake.sources.manifest import audit_timestamps, snapshot_manifest
from ticklake.sources.snapshots import read_snapshots, stamp_snapshots

log = logging.getLogger("ticklake.warehouse")

FIRST_LOAD = 1
ROWS_PER_TASK = 1_000_000
ROW_GROUP_BYTES = 16 << 20
QUOTE_SPLIT_BYTES = 8 << 20
SHUFFLE_BYTES_PER_TASK = 16 << 20


class Phases:
    """Start and length of each phase of one load."""

    def __init__(self):
        self.run = uuid.uuid4().hex
        self.started_at, self.start = datetime.now(UTC), time.monotonic()
        self.times: dict[str, tuple[datetime, float]] = {}

    @contextmanager
    def phase(self, name: str):
        started_at, start = datetime.now(UTC), time.monotonic()
        yield
        self.times[name] = (started_at, time.monotonic() - start)
        log.info("phase %s took %.2fs", name, self.times[name][1])

    def rows(self, counts: dict[str, int], total: int) -> list[tuple]:
        """A row of `load_timings` for each phase with a count, and one for the load up to now."""
        times = {name: self.times[name] for name in counts}
        times["total"] = (self.started_at, time.monotonic() - self.start)
        numbers = counts | {"total": total}
        return [(self.run, name, at, numbers[name], took, numbers[name] / took) for name, (at, took) in times.items()]


@dataclass
class Warehouse:
    """Paths and typed readers and writers of the stored tables."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _read(self, table: str, schema) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException:
            return None

    # -- companies: versioned, published through a pointer --------------------------------

    def companies_version(self) -> int:
        pointer = self._read("companies_current", "version long")
        if pointer is None:
            return 0
        row = pointer.agg(F.max("version")).first()
        return int(row[0] or 0)

    def companies(self) -> DataFrame | None:
        version = self.companies_version()
        if version == 0:
            return None
        return self.spark.read.schema(schemas.COMPANIES).parquet(self.path(f"companies/version={version}"))

    def replace_companies(self, companies: DataFrame) -> DataFrame:
        """Writes a new version of the company table and publishes it; returns the stored table."""
        version = self.companies_version() + 1
        companies.select(*schemas.COMPANIES.fieldNames()).write.mode("overwrite").parquet(
            self.path(f"companies/version={version}")
        )
        self.spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").parquet(
            self.path("companies_current")
        )
        return self.companies()

    # -- facts ---------------------------------------------------------------------------

    def writers(self, rows: int) -> int:
        """Write tasks of a table of about so many rows: the session's shuffle parallelism at least.

        An explicit count keeps adaptive execution from merging a small
        write into one task that would create every partition folder alone.
        """
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK)

    # -- quotes: written once by the load that reads them -----------------------------------

    def last_load(self) -> int:
        """The number of the latest load with names in the ledger, 0 if there is none."""
        ledger = self._read("file_done", schemas.with_field(schemas.FILE_DONE, "load", IntegerType()))
        return 0 if ledger is None else ledger.agg(F.max("load")).first()[0] or 0

    def write_quotes(self, quotes: DataFrame, load: int) -> None:
        """Writes the quotes that a load has read, as they come and without a shuffle; a rerun replaces them.

        Files land in order of time, so small row groups hold few days each, and readers skip those of other days.
        """
        (
            quotes.withColumn("day", F.to_date("ts"))
            .write.mode("overwrite")
            .option("compression", "zstd")
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .parquet(self.path(f"quotes/load={load}"))
        )

    def quotes(self, upto: int, since: int = 1) -> DataFrame:
        """The stored quotes of some loads, with their `day`.

        First and last values are found by sorting what a task gets, so that must not grow with the table: these
        quotes are read in small splits, and shuffled into more tasks the more there are, whatever the session's settings.
        """
        fields = schemas.with_field(schemas.with_field(schemas.QUOTES, "day", DateType()), "load", IntegerType())
        reader = session_like(
            self.spark,
            {
                "spark.sql.files.maxPartitionBytes": str(QUOTE_SPLIT_BYTES),
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_BYTES_PER_TASK),
            },
        )
        stored = Warehouse(reader, self.root)._read("quotes", fields)
        if stored is None:
            return self.spark.createDataFrame([], fields).drop("load")
        chosen = stored.where(F.col("load").between(since, upto)).drop("load")
        # Parquet footers hold the number of rows, so no column is read for it.
        reader.conf.set("spark.sql.shuffle.partitions", str(self.writers(chosen.count())))
        return chosen

    def quotes_of_days(self, days: list[date], upto: int) -> DataFrame:
        """The stored quotes of some days."""
        return self.quotes(upto).where(F.col("day").isin(days))

    def stocks(self) -> DataFrame | None:
        return self._read("stocks", schemas.with_field(schemas.STOCKS, "day", DateType()))

    def daystocks(self) -> DataFrame | None:
        return self._read("daystocks", schemas.with_field(schemas.DAYSTOCKS, "month", StringType()))

    def write_stocks(self, ticks: DataFrame, rows: int = 0) -> None:
        """Writes ticks (about `rows`, for the number of tasks) partitioned by day, replacing only the days present.

        Range partitioning on (day, cid, time) gives evenly sized write tasks
        even when one day or one company dominates, each task covering a
        contiguous key range (few partition folders per task, sorted row groups).
        """
        (
            ticks.select(*schemas.STOCKS.fieldNames())
            .withColumn("day", F.to_date("date"))
            .repartitionByRange(self.writers(rows), "day", "cid", "date")
            .sortWithinPartitions("day", "cid", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path("stocks"))
        )

    def write_daystocks(self, bars: DataFrame) -> None:
        """Writes bars partitioned by month, replacing only the months present."""
        (
            bars.select(*schemas.DAYSTOCKS.fieldNames())
            .withColumn("month", F.date_format("date", "yyyy-MM"))
            .hint("rebalance", "month")
            .sortWithinPartitions("month", "cid", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(self.path("daystocks"))
        )

    def clear(self, *tables: str) -> None:
        """Empties tables; a load empties the ledger first, so that one that stops leaves nothing marked as done."""
        kinds = {"file_done": (schemas.FILE_DONE, "load"), "quotes": (schemas.QUOTES, "load")}
        kinds |= {"stocks": (schemas.STOCKS, "day"), "daystocks": (schemas.DAYSTOCKS, "month")}
        for table in tables:
            schema, column = kinds[table]
            empty = self.spark.createDataFrame([], schema).withColumn(column, F.lit(None).cast("string"))
            writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy(column).parquet(self.path(table))

    def relabel(self, ids: DataFrame) -> None:
        """Gives the stored ticks and bars of some symbols (symbol, cid) their final company id.

        Only partitions with a row to change are rewritten; their list is bounded by the calendar.
        """
        final = ids.select("symbol", F.col("cid").alias("_final"))
        for table, column, write in (("stocks", "day", self.write_stocks), ("daystocks", "month", self.write_daystocks)):
            stored = getattr(self, table)()
            wrong = stored.join(final, "symbol").where(~F.col("cid").eqNullSafe(F.col("_final")))
            parts = [row[0] for row in wrong.select(column).distinct().collect()]
            if parts:
                labelled = stored.where(F.col(column).isin(parts)).join(final, "symbol", "left")
                write(_materialize(labelled.withColumn("cid", F.coalesce("_final", "cid")).drop("_final", column)))

    def empty_partitions(self, table: str, schema, column: str, values: list) -> None:
        """Replaces partitions by empty ones; a dynamic overwrite leaves those alone that get no rows."""
        for value in values:
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(f"{table}/{column}={value}"))

    # -- ledger and listings --------------------------------------------------------------

    def ledger(self) -> DataFrame | None:
        return self._read("file_done", schemas.FILE_DONE)

    def append_ledger(self, names: DataFrame, load: int) -> None:
        """Adds the names of files that a load has stored."""
        names.select("name").write.mode("append").parquet(self.path(f"file_done/load={load}"))

    def feed_listings(self) -> DataFrame | None:
        return self._read("feed_listings", schemas.FEED_LISTINGS)

    def write_feed_listings(self, listings: DataFrame) -> None:
        listings.select(*schemas.FEED_LISTINGS.fieldNames()).write.mode("overwrite").parquet(self.path("feed_listings"))

    # -- quarantine -----------------------------------------------------------------------

    def write_checked_quotes(self, quotes: DataFrame) -> None:
        """Writes accepted quotes, and rejected ones with their `reason`, apart and in one pass; a rerun replaces both."""
        judged = quotes.withColumn("reason", reject_reason()).withColumn("rejected", F.col("reason").isNotNull())
        writer = judged.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("rejected").parquet(self.path("checked_quotes"))

    def checked_quotes(self) -> DataFrame | None:
        """All checked quotes; `rejected` tells the quarantine from the accepted ones."""
        kinds = schemas.with_field(schemas.with_field(schemas.QUOTES, "reason", StringType()), "rejected", BooleanType())
        return self._read("checked_quotes", kinds)

    # -- cleaned quotes ---------------------------------------------------------------------

    def write_clean_quotes(self, quotes: DataFrame) -> dict[str, int]:
        """Cleans quotes into the table `clean_quotes` and counts the effect of every rule in the same pass.

        The counts are also stored, as the table `cleaning_report` (rule, quotes).
        """
        seen = Observation("cleaning")
        judged = judge_quotes(quotes).observe(seen, *effects())
        without_repeats(judged).write.mode("overwrite").parquet(self.path("clean_quotes"))
        counts = dict.fromkeys([*DROP_REASONS, "renamed", "kept"], 0) | seen.get
        counts["repeated"] = counts.pop("kept") - self.clean_quotes().count()
        self.spark.createDataFrame(list(counts.items()), "rule string, quotes long").coalesce(1).write.mode("overwrite").parquet(
            self.path("cleaning_report")
        )
        return counts

    def clean_quotes(self) -> DataFrame | None:
        return self._read("clean_quotes", schemas.CLEAN_QUOTES)

    # -- log of loads -----------------------------------------------------------------------

    def log_timings(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, schemas.LOAD_TIMINGS).coalesce(1).write.mode("append").parquet(self.path("load_timings"))

    def load_timings(self) -> DataFrame | None:
        return self._read("load_timings", schemas.LOAD_TIMINGS)

    # -- SQL --------------------------------------------------------------------------------

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Runs Spark SQL over the stored tables `companies`, `markets`, `stocks` and `daystocks`.

        Named parameters (`:name`) are bound, never pasted into the text. The tables are views of a session of
        their own with the caller's settings, so views of the caller stay as they are and aren't seen. Errors are
        raised. Commands run at once, so this is for trusted callers.
        """
        session = session_like(self.spark)
        own = Warehouse(session, self.root)
        stored = {"companies": own.companies(), "stocks": own.stocks(), "daystocks": own.daystocks()}
        return sql_query(session, stored | {"markets": markets_dim(session)}, query, args)

    def counts(self) -> DataFrame:
        """Rows per stored table."""
        tables = {
            "companies": self.companies(),
            "stocks": self.stocks(),
            "daystocks": self.daystocks(),
            "file_done": self.ledger(),
        }
        rows = [(name, int(df.count()) if df is not None else 0) for name, df in tables.items()]
        return self.spark.createDataFrame(rows, "table string, rows long")


def _report_rejects(files: DataFrame, manifest: DataFrame, loaded: int) -> None:
    rejected = audit_timestamps(files).where(F.col("reason") != "year_mismatch").count()
    log.info("skipped %d files with unparseable names; %d listed files hold no rows", rejected, manifest.count() - loaded)


def _materialize(df: DataFrame) -> DataFrame:
    """Cuts the lineage of `df` with a reliable checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def load_warehouse(files: DataFrame, rows: DataFrame, root: str, month_batches: int | None = None) -> DataFrame:
    """Whole load: the quotes, companies, then ticks by day and bars by month, then the ledger.

    Every listed snapshot is read; unparseable names and files without rows
    are reported and never enter the ledger. The quotes are stamped and stored
    once, and the other tables are built from the stored ones. With
    `month_batches`, months are loaded in groups of that many, each group's
    ledger names appended after its data, so a stopped load keeps its finished
    groups (see `resume_load`). A rerun overwrites everything but the log of
    loads: the tables equal those of one run. Returns the rows of each table.
    """
    wh, phases = Warehouse(files.sparkSession, root), Phases()
    manifest = snapshot_manifest(files)
    wh.clear("file_done", "quotes", "stocks", "daystocks")
    with phases.phase("quotes"):
        wh.write_quotes(stamp_snapshots(manifest, rows), FIRST_LOAD)
        quotes = wh.quotes(FIRST_LOAD)
        size = quotes.count()
    with phases.phase("companies"):
        wh.write_feed_listings(company_ops.feed_listings(company_ops.latest_in_feed(quotes)))
        companies = wh.replace_companies(company_ops.build_companies_from_listings(wh.feed_listings()))
        counts = {"companies": companies.count()}
    if month_batches is None:
        with phases.phase("stocks"):
            wh.write_stocks(tick_ops.symbol_ticks(quotes, companies), size)
            # A tick is a traded quote: the company lookup keeps every row.
            counts["stocks"] = tick_ops.filter_traded(quotes).count()
        with phases.phase("daystocks"):
            wh.write_daystocks(bar_ops.traded_bars(bar_ops.daily_bars(quotes, companies)))
            counts["daystocks"] = wh.daystocks().count()
        with phases.phase("file_done"):
            wh.append_ledger(file_ops.loaded_paths(quotes).select(F.col("path").alias("name")), FIRST_LOAD)
            counts["file_done"] = wh.ledger().count()
        wh.log_timings(phases.rows(counts, size))
    else:
        _load_months(wh, months_of(manifest), quotes, companies, month_batches, phases)
        counts = {row.table: row.rows for row in wh.counts().collect()}
    _report_rejects(files, manifest, counts["file_done"])
    return wh.spark.createDataFrame(list(counts.items()), "table string, rows long")


def months_of(files: DataFrame) -> list[str]:
    """Distinct snapshot months of a table with a `day`, such as a manifest (a calendar-bounded list)."""
    return [r[0] for r in files.select(F.date_format("day", "yyyy-MM")).distinct().orderBy(1).collect()]


def _load_months(wh: Warehouse, months: list[str], quotes: DataFrame, companies: DataFrame, group: int, phases: Phases) -> None:
    """Loads whole months in groups; each group's facts are written before its ledger names."""
    for i in range(0, len(months), group):
        chosen = months[i : i + group]
        part = quotes.where(F.date_format("day", "yyyy-MM").isin(chosen))
        with phases.phase(f"months {chosen[0]}..{chosen[-1]}"):
            wh.write_stocks(tick_ops.symbol_ticks(part, companies), part.count())
            wh.write_daystocks(bar_ops.traded_bars(bar_ops.daily_bars(part, companies)))
            names = file_ops.loaded_paths(part).select(F.col("path").alias("name"))
            wh.append_ledger(names.join(wh.ledger(), "name", "left_anti"), FIRST_LOAD)


def resume_load(files: DataFrame, rows: DataFrame, root: str, month_batches: int | None = None) -> DataFrame:
    """Restarts a stopped `load_warehouse` so the tables end as one uninterrupted load leaves them.

    The ledger tells which files are done. Every month holding a file not in
    the ledger is redone whole, replacing its day and month partitions, so
    rows a stopped run already wrote are overwritten, never duplicated;
    ledger names are added only after their month's data is written. The
    company table is rebuilt from all quotes; if that changes any stored id,
    every month is redone.
    """
    spark = files.sparkSession
    wh = Warehouse(spark, root)
    ledger = wh.ledger()
    if ledger is None or wh.companies() is None:
        return load_warehouse(files, rows, root, month_batches)
    phases = Phases()
    manifest = snapshot_manifest(files)
    # The stopped load may not have stored all quotes.
    wh.clear("quotes")
    wh.write_quotes(stamp_snapshots(manifest, rows), FIRST_LOAD)
    quotes = wh.quotes(FIRST_LOAD)
    with phases.phase("companies"):
        wh.write_feed_listings(company_ops.feed_listings(company_ops.latest_in_feed(quotes)))
        built = _materialize(company_ops.build_companies_from_listings(wh.feed_listings()))
        if not wh.companies().select("symbol", "id").exceptAll(built.select("symbol", "id")).isEmpty():
            wh.clear("file_done", "stocks", "daystocks")
        companies = wh.replace_companies(built)
    done = wh.ledger().select(F.col("name").alias("path"))
    # Stored quotes are those of listed files, and know their day.
    unfinished = months_of(quotes.select("path", "day").distinct().join(done, "path", "left_anti"))
    if unfinished:
        _load_months(wh, unfinished, quotes, companies, month_batches or len(unfinished), phases)
    return wh.counts()


def incremental_load(
    files: DataFrame, rows: DataFrame, ledger: DataFrame, master: DataFrame, root: str
) -> DataFrame:
    """Loads only files missing from the ledger and rebuilds the days they touch.

    Companies are upserted first (existing ids kept, new symbols numbered
    after the largest id). Each affected day is rebuilt from all of its
    quotes: those of earlier loads are read from the warehouse, the others from
    `rows`. Its tick partition is replaced, and its bars replace the old ones
    within their month, whose other days are kept. Ticks and bars of other days
    get the ids of symbols that had none before. The ledger gains the newly
    loaded files last. Returns the rebuilt bars (symbol, date, cid, open, close,
    high, low, volume). With nothing pending, nothing changes.
    """
    wh = Warehouse(files.sparkSession, root)
    before, load = wh.last_load(), wh.last_load() + 1
    manifest = snapshot_manifest(files)
    pending = file_ops.pending_files(manifest, ledger)
    # The affected days are few: bounded by the calendar.
    days = sorted(row.day for row in pending.select("day").distinct().collect())
    old_listings = wh.feed_listings()
    if old_listings is None:
        # The first load here: companies need the quotes of all days.
        wh.write_quotes(stamp_snapshots(manifest, rows), load)
    else:
        stored = file_ops.loaded_paths(wh.quotes_of_days(days, before))
        unread = manifest.where(F.col("day").isin(days)).join(stored, "path", "left_anti")
        wh.write_quotes(stamp_snapshots(unread, rows), load)
    listings = company_ops.feed_listings(company_ops.latest_in_feed(wh.quotes(load, since=load)))
    if old_listings is not None:
        listings = merge_listings(old_listings, listings)
    listings = _materialize(listings)
    built = company_ops.tag_listings(company_ops.merge_feeds(listings))
    new_ids = _materialize(company_ops.assign_company_ids(built, master))
    companies = wh.replace_companies(company_ops.upsert_companies(built, master, new_ids))
    wh.write_feed_listings(listings)

    day_quotes = wh.quotes_of_days(days, load)
    smallest_ids = companies.groupBy("symbol").agg(F.min("id").alias("id"))
    ticks = {row.day: row["count"] for row in tick_ops.filter_traded(day_quotes).groupBy(F.to_date("ts").alias("day")).count().collect()}
    wh.write_stocks(tick_ops.symbol_ticks(day_quotes, smallest_ids), sum(ticks.values()))
    wh.empty_partitions("stocks", schemas.STOCKS, "day", [day for day in days if day not in ticks])
    rebuilt = _materialize(bar_ops.traded_bars(bar_ops.daily_bars(day_quotes, smallest_ids)))
    bars, old = rebuilt, wh.daystocks()
    months = sorted({f"{day:%Y-%m}" for day in days})
    if old is not None:
        kept = old.where(F.col("month").isin(months) & ~F.col("date").isin(days)).drop("month")
        bars = _materialize(kept.unionByName(rebuilt))
    wh.write_daystocks(bars)
    filled = {row.month for row in bars.select(F.date_format("date", "yyyy-MM").alias("month")).distinct().collect()}
    wh.empty_partitions("daystocks", schemas.DAYSTOCKS, "month", [month for month in months if month not in filled])
    if before and not new_ids.isEmpty():
        wh.relabel(new_ids.select("symbol", F.col("id").alias("cid")))

    # The new ledger is materialized first: `ledger` may be the very table that gains the names.
    done = _materialize(file_ops.update_ledger(ledger, pending, day_quotes))
    known = wh.ledger()
    wh.append_ledger(done if known is None else done.join(known, "name", "left_anti"), load)
    log.info("incremental load %d: %d affected days", load, len(days))
    return rebuilt.select(*bar_ops.BAR_COLUMNS)


def load_by_landing_year(files: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """Fills a fresh warehouse by one load for each calendar year in which files landed; the stored bars.

    The first is a whole load, the others are incremental, and each sees only the files landed by its end. So late
    files revise, add or remove bars of earlier loads, and company ids stay as first given.
    """
    wh = Warehouse(files.sparkSession, root)
    landed = F.year("landed_at")
    years = sorted(row[0] for row in files.select(landed).where(landed.isNotNull()).distinct().collect())
    load_warehouse(files.where(landed == years[0]) if years else files.limit(0), rows, root)
    for year in years[1:]:
        # The quotes of files that landed earlier are read from the warehouse.
        incremental_load(files.where(landed == year), rows, wh.ledger(), wh.companies(), root)
    return wh.daystocks().select(*bar_ops.BAR_COLUMNS)


def load_under_dimension(wh: Warehouse, quotes: DataFrame, master: DataFrame) -> None:
    """Stores an existing company dimension with the ticks and bars of `quotes`, labelled by it.

    A symbol that the dimension holds twice gets 0 as company id, since neither row can be told to be right.
    """
    wh.replace_companies(master)
    ids = tick_ops.master_company_ids(master).withColumnRenamed("cid", "id")
    wh.write_stocks(tick_ops.symbol_ticks(quotes, ids), quotes.count())
    wh.write_daystocks(bar_ops.traded_bars(bar_ops.daily_bars(quotes, ids)))


def merge_duplicate_companies(wh: Warehouse) -> DataFrame:
    """Leaves each symbol one company id, the smallest, and gives it to the symbol's stored ticks and bars.

    Returns the merged symbols with `kept_id`, `dropped_ids` and their number of stored `ticks`. Companies that share
    only a name stay apart, and so do those without a symbol. A second run finds nothing to merge.
    """
    companies = wh.companies()
    merged = _materialize(company_ops.duplicate_ids(companies))
    if merged.isEmpty():
        return merged.withColumn("ticks", F.lit(0).cast("long"))
    wh.relabel(merged.select("symbol", F.col("kept_id").alias("cid")))
    dropped = merged.select(F.explode("dropped_ids").alias("id"))
    wh.replace_companies(_materialize(companies.join(dropped, "id", "left_anti")))
    ticks = wh.stocks().groupBy("symbol").agg(F.count("*").alias("ticks"))
    return merged.join(ticks, "symbol", "left").withColumn("ticks", F.coalesce("ticks", F.lit(0)))


def merge_listings(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per feed and symbol, the later of a stored and a fresh listing (by snapshot time)."""
    both = stored.select(*schemas.FEED_LISTINGS.fieldNames()).unionByName(fresh.select(*schemas.FEED_LISTINGS.fieldNames()))
    latest = both.groupBy("feed", "symbol").agg(F.max(F.struct("ts", "path", "name", "pea", "kept")).alias("_l"))
    return latest.select("feed", "symbol", "_l.name", "_l.ts", "_l.path", "_l.pea", "_l.kept")


def store_decoded_files(contents: DataFrame, root: str) -> DataFrame:
    """Decodes raw snapshot files (path, content) into the table `decoded_files`; returns its rows.

    Files that can't be decoded are listed in the table `undecodable_files`, with their reason. Each file is
    decoded once.
    """
    path = f"{root.rstrip('/')}/decoded_files"
    decoded = decode_files(contents).withColumn("failed", F.col("reason").isNotNull())
    decoded.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("failed").parquet(path)
    stored = contents.sparkSession.read.schema(f"{DECODED_KIND}, failed boolean").parquet(path)
    undecodable_files(stored.where("failed")).write.mode("overwrite").parquet(f"{root.rstrip('/')}/undecodable_files")
    return decoded_rows(stored.where("NOT failed"))


def load_drop_folder(spark: SparkSession, drop_root: str, root: str, month_batches: int | None = None) -> DataFrame:
    """Whole load straight from a folder of snapshot files: list, decode on executors, load.

    Files that cannot be decoded are listed in the table `undecodable_files`
    and, holding no rows, never enter the ledger.
    """
    rows = store_decoded_files(read_drop_folder(spark, drop_root), root)
    return load_warehouse(list_drop_folder(spark, drop_root), rows, root, month_batches)
