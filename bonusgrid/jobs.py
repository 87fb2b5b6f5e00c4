"""Jobs with storage: incremental ingest, calculations that store and bill
their results, exports that write files, and the daily run.

A ``BonusStore`` lives in one folder (on a cluster: below the shared folder
named by ``spark.checkpoint.dir``). Commands here that take
``(spark, tables_dir)`` run the job against a fresh store of their own and
return what it stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusgrid import schemas
from bonusgrid.commands import DEFAULT_AS_OF, DEFAULT_CALCULATION, CalculationFailed, _date
from bonusgrid.functions.feeds import feed_name
from bonusgrid.operators.joins import checked_broadcast
from bonusgrid.plans import config as C
from bonusgrid.plans import export as X
from bonusgrid.plans import insights, outcomes
from bonusgrid.plans.calculate import DEFAULT_OWN_PROVIDER, RESULT_COLUMNS, Calculation, Market
from bonusgrid.plans.config import RUN_KEYS
from bonusgrid.plans.ingest import Ingest, delivery_business_date
from bonusgrid.session import fresh_subdir, join_path, written_once
from bonusgrid.sources.feed import member_header_binding
from bonusgrid.sources.store import SliceTable, append_table, new_run_id, read_table_or_empty, replace_slices
from bonusgrid.sources.tables import Tables, load_tables

RESULT_SLICE = ["date_calculated", "bonuscalculation1_id"]


@dataclass
class BonusStore:
    """Snapshots, quarantine, results, billing and failures below one folder."""

    spark: SparkSession
    root: str

    @cached_property
    def snapshots(self) -> SliceTable:
        return SliceTable(self.spark, join_path(self.root, "snapshots"), schemas.SNAPSHOT_STORED,
                          ["feed", "snapshot_date"], ["delivery_id"], ["delivered_at", "delivery_id"])

    @cached_property
    def quarantine(self) -> SliceTable:
        return SliceTable(self.spark, join_path(self.root, "quarantine"), schemas.QUARANTINE_STORED,
                          ["feed", "snapshot_date"], ["delivery_id"], ["delivered_at", "delivery_id"])

    @cached_property
    def results(self) -> SliceTable:
        return SliceTable(self.spark, join_path(self.root, "results"), schemas.BONUS_RESULTS, RESULT_SLICE)

    @property
    def arrivals_path(self) -> str:
        return join_path(self.root, "arrivals")

    @property
    def billing_path(self) -> str:
        return join_path(self.root, "billing")

    @property
    def failures_path(self) -> str:
        return join_path(self.root, "failures")

    @property
    def exports_path(self) -> str:
        return join_path(self.root, "exports")

    # Reading ---------------------------------------------------------------
    def market(self) -> Market:
        versions = self.snapshots.current_versions()
        if versions is None:
            empty = self.spark.createDataFrame([], schemas.SNAPSHOT)
            return Market(empty, empty.select("feed", "snapshot_date"))
        available = versions.where(F.col("rows") > 0).select("feed", "snapshot_date")
        return Market(self.snapshots.current().select(*schemas.SNAPSHOT_COLUMNS), available)

    def stored_snapshots(self) -> DataFrame:
        versions = self.snapshots.current_versions()
        if versions is None:
            return self.spark.createDataFrame([], "feed string, snapshot_date date, delivery_id bigint, rows bigint")
        return versions.where(F.col("rows") > 0).select("feed", "snapshot_date", "delivery_id", "rows")

    def rejects(self) -> DataFrame:
        """The quarantine of the stored snapshots' deliveries."""
        return self.quarantine.current().select(*schemas.REJECTS.fieldNames())

    def arrivals(self) -> DataFrame:
        """What each ingest run read of a delivery: its members and the lines of readable ones."""
        return read_table_or_empty(self.spark, self.arrivals_path, schemas.ARRIVALS)

    def ingested(self) -> DataFrame:
        """Arrivals whose run committed its snapshot."""
        commits = self.snapshots.commits()
        if commits is None:
            return self.arrivals().limit(0)
        return self.arrivals().join(commits.select("delivery_id", "run"), ["delivery_id", "run"], "left_semi")

    # Writing ---------------------------------------------------------------
    def write_ingest(self, ingest: Ingest, versions: DataFrame, run_id: int, compression: str = "gzip") -> None:
        """Store the quarantine and the snapshots of an ingest and commit them for
        every slice of ``versions`` (feed, snapshot_date, delivery_id, delivered_at).

        Both read the ingest's staging table, so each line is parsed once."""
        files = ingest.feed_files
        members = ingest.current_members.select("file_id", "feed", "snapshot_date", "delivery_id")
        self.quarantine.write(ingest.rejects.join(checked_broadcast(members, bounded_by=files), "file_id"), versions, run_id)
        slices = versions.select("feed", "snapshot_date", "delivery_id")
        self.snapshots.write(ingest.snapshots.join(checked_broadcast(slices, bounded_by=files), ["feed", "snapshot_date"]),
                             versions, run_id, compression=compression)

    def result_history(self, base: DataFrame | None = None) -> DataFrame:
        """Stored results: ``base`` (earlier history) with committed slices replaced."""
        versions = self.results.current_versions()
        current = self.results.current().select(*RESULT_COLUMNS)
        if base is None:
            return current
        if versions is None:
            return base.select(*RESULT_COLUMNS)
        return replace_slices(base.select(*RESULT_COLUMNS), current, versions, RESULT_SLICE)

    def billing(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.billing_path, schemas.BILLING)

    def failures(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.failures_path, schemas.FAILURES_STORED)


def new_store(spark: SparkSession, name: str = "store") -> BonusStore:
    return BonusStore(spark, fresh_subdir(spark, name))


# Ingest -----------------------------------------------------------------------

def current_deliveries(tables: Tables, scope: DataFrame | None = None) -> DataFrame:
    """Every delivery that no later one supersedes, with the number of its members,
    optionally only for the (feed, snapshot_date) pairs of ``scope``."""
    current = delivery_business_date(tables.feed_files).where(~F.col("superseded")).select(
        "delivery_id", feed_name(F.col("archive")).alias("feed"), "snapshot_date", "delivered_at")
    if scope is not None:
        current = current.join(checked_broadcast(scope.select("feed", "snapshot_date").distinct()),
                               ["feed", "snapshot_date"], "left_semi")
    return current.join(tables.feed_files.groupBy("delivery_id").agg(F.count("*").alias("members")), "delivery_id")


def count_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The number of ``lines`` of each delivery's readable members."""
    members = member_header_binding(files).where(F.col("is_data") & (F.size("missing") == 0)).select("delivery_id", "file_id")
    return lines.select("file_id").join(checked_broadcast(members), "file_id").groupBy("delivery_id").agg(
        F.count("*").alias("lines"))


def run_ingest(tables: Tables, store: BonusStore, compression: str = "gzip", scope: DataFrame | None = None) -> int:
    """Ingest every current delivery that is new to the store or has grown since:
    write its snapshot (gzip Parquet by feed and Berlin date) and quarantine, then
    commit.

    The lines that were read are counted, so members and lines that come in
    meanwhile lead to another ingest of their delivery next time. Only deliveries
    that the store already has are counted beforehand, reading one column; new
    ones are read once in all. A delivery is committed even when it yields no
    rows, so a later delivery with nothing usable still replaces (empties) its
    snapshot. Returns the number of deliveries ingested. ``scope`` limits the
    ingest to some (feed, snapshot_date) pairs, e.g. those a day's calculations
    read."""
    run_id, files = new_run_id(), tables.feed_files
    pending = current_deliveries(tables, scope)
    if store.snapshots.commits() is not None:
        known = files.join(checked_broadcast(store.ingested().select("delivery_id").distinct()), "delivery_id", "left_semi")
        seen = ["delivery_id", "members", "lines"]
        counted = pending.join(count_lines(tables.feed_lines, known), "delivery_id", "left").withColumn(
            "lines", F.coalesce("lines", F.lit(0)))
        pending = counted.join(store.ingested().select(*seen), seen, "left_anti").drop("lines")
    pending = written_once(pending, "pending-deliveries")
    count = pending.count()
    if count:
        files = files.join(checked_broadcast(pending.select("delivery_id")), "delivery_id", "left_semi")
        ingest = Ingest(tables.with_table("feed_files", files))
        arrived = pending.join(count_lines(ingest.current_lines, files), "delivery_id", "left").select(
            *pending.columns, F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.lit(run_id).cast("bigint").alias("run"))
        append_table(arrived, store.arrivals_path)
        store.write_ingest(ingest, pending, run_id, compression)
    return count


def ingest_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market snapshots that an ingest of every delivery stores."""
    return _ingested_store(spark, load_tables(spark, tables_dir), "market").market().snapshots


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine that an ingest of every delivery stores."""
    return _ingested_store(spark, load_tables(spark, tables_dir), "rejects").rejects()


def ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the deliveries in two increments of arrival time (as if the
    second half had not arrived yet at the first run), then once more with
    nothing new; list the stored snapshots with their delivery and rows."""
    t = load_tables(spark, tables_dir)
    store = new_store(spark, "ingest")
    cutoff = t.feed_files.agg(F.percentile_approx(F.unix_micros("delivered_at"), 0.5).alias("c")).collect()[0]["c"]
    if cutoff is not None:
        early = t.feed_files.where(F.unix_micros("delivered_at") <= F.lit(cutoff))
        run_ingest(t.with_table("feed_files", early), store)
    run_ingest(t, store)
    run_ingest(t, store)
    return store.stored_snapshots()


# Calculation ------------------------------------------------------------------

def run_calculations(tables: Tables, store: BonusStore, runs: DataFrame, market: Market | None = None,
                     own_provider: str = DEFAULT_OWN_PROVIDER, margin_rule: str = "coded",
                     inserted: dt.datetime | None = None) -> Calculation:
    """Calculate the runs, store every successful run's results (replacing its
    slice, campaign and commodity not part of the key), append one billing row
    per successful run (also for zero rows) and log the failed runs."""
    spark = tables.spark
    market = market or store.market()
    calc = Calculation(tables, market, runs, own_provider, margin_rule)
    calc.write_lookups()
    run_id = new_run_id()
    good = calc.good_runs.select(F.col("as_of").alias("date_calculated"), "bonuscalculation1_id")
    store.results.write(calc.results, good, run_id)
    inserted = inserted or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Counts come from what was just committed, not from a second calculation.
    committed = store.results.current_versions().where(F.col("run") == run_id).select(
        F.col("date_calculated").alias("as_of"), "bonuscalculation1_id", F.col("rows").alias("__rows"))
    billing = calc.good_runs.select(*RUN_KEYS, "suffix").join(committed, RUN_KEYS, "left").select(
        F.lit(inserted).cast("timestamp").alias("inserted"), F.col("suffix").alias("department_responsible"),
        F.concat(F.lit("bonuscalculation "), F.col("bonuscalculation1_id").cast("string")).alias("billing_name"),
        F.coalesce("__rows", F.lit(0)).cast("bigint").alias("amount"),
    )
    append_table(billing.coalesce(1), store.billing_path)
    append_table(calc.failures.withColumn("run", F.lit(run_id).cast("bigint")).coalesce(1), store.failures_path)
    return calc


def _ingested_store(spark: SparkSession, t: Tables, name: str, runs: DataFrame | None = None) -> BonusStore:
    """A fresh store holding the snapshots the runs can read (all when None)."""
    from bonusgrid.plans.market import run_scope

    store = new_store(spark, name)
    run_ingest(t, store, scope=run_scope(runs) if runs is not None else None)
    return store


def calculate_bonuses(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                      as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER,
                      margin_rule: str = "coded") -> DataFrame:
    """Calculate, store and bill one calculation for one date; return its stored
    rows. Raises CalculationFailed without a snapshot or an internal cost row."""
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)], [bonuscalculation1_id])
    store = _ingested_store(spark, t, "calculation", runs)
    run_calculations(t, store, runs, own_provider=own_provider, margin_rule=margin_rule)
    failed = store.failures().first()
    if failed:
        raise CalculationFailed(failed["reason"])
    return store.result_history()


def calculate_bonuses_commented(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                                as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """As calculate_bonuses with the margin filter read as bonus_needed <= margin_cap."""
    return calculate_bonuses(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, margin_rule="commented")


def calculate_all(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """Every calculation for one business date; failing calculations are
    logged (no_snapshot / no_internal_cost) and contribute no rows."""
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)])
    store = _ingested_store(spark, t, "calc-all", runs)
    run_calculations(t, store, runs, own_provider=own_provider)
    return store.result_history()


def calculation_failures(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)])
    store = _ingested_store(spark, t, "calc-fail", runs)
    run_calculations(t, store, runs)
    return store.failures().drop("run")


def backfill_dates(tables: Tables) -> tuple[dt.date, dt.date]:
    row = delivery_business_date(tables.feed_files).agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")).collect()[0]
    return row["first"], row["last"]


def _backfill_runs(tables: Tables, first=None, last=None) -> DataFrame:
    """Every calculation on every date of a range (default: all dates with deliveries)."""
    if first is None or last is None:
        f, l_ = backfill_dates(tables)
        first, last = first or f, last or l_
    first, last = _date(first), _date(last)
    return C.runs_for(tables, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])


def calculate_backfill(spark: SparkSession, tables_dir: str, first=None, last=None,
                       own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """Every calculation for every business date in a range, each date on its
    own (validity, snapshot choice and date_calculated use that date); one
    plan for all dates."""
    t = load_tables(spark, tables_dir)
    store = _ingested_store(spark, t, "backfill")
    run_calculations(t, store, _backfill_runs(t, first, last), own_provider=own_provider)
    return store.result_history()


def billing_rows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Billing rows appended by one run of every calculation on a date."""
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)])
    store = _ingested_store(spark, t, "billing", runs)
    run_calculations(t, store, runs)
    return store.billing()


def results_replace(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """bonus_history with the slices of one calculate_all run replaced."""
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)])
    store = _ingested_store(spark, t, "replace", runs)
    run_calculations(t, store, runs)
    return store.result_history(base=t.bonus_history)


def calculate_restart(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run a calculation, leave a second run stopped after writing its data
    but before committing it, then run it to completion: the stored slice equals
    the last complete run alone; other slices of the history are untouched."""
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)], [bonuscalculation1_id])
    store = _ingested_store(spark, t, "restart", runs)
    run_calculations(t, store, runs)
    # A stopped run: its data reaches storage but it never commits.
    stopped = Calculation(t, store.market(), runs)
    stopped.results.withColumn("run", F.lit(new_run_id()).cast("bigint")).write.mode("append").partitionBy(
        "date_calculated", "bonuscalculation1_id", "run").parquet(store.results.path)
    run_calculations(t, store, runs)
    history = store.result_history(base=t.bonus_history)
    return history.where((F.col("bonuscalculation1_id") == bonuscalculation1_id)
                         & (F.col("date_calculated") == F.lit(_date(as_of))))


# Insights ---------------------------------------------------------------------

def _calculation(spark: SparkSession, tables_dir: str, as_of, own_provider: str) -> Calculation:
    """Every calculation of a date over freshly stored snapshots; its results aren't stored."""
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)])
    return Calculation(t, _ingested_store(spark, t, "insights", runs).market(), runs, own_provider)


def bonus_explain(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """The competitor offer that each bonus of a date answers."""
    return insights.bonus_explain(_calculation(spark, tables_dir, as_of, own_provider))


def market_reach(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                 own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """Households at each market position, with and without the bonuses of a date."""
    return insights.market_reach(_calculation(spark, tables_dir, as_of, own_provider))


def cap_scenarios(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER,
                  factors: Sequence[float] = (0.5, 0.75, 1.0, 1.25, 1.5)) -> DataFrame:
    """What a date's calculations would pay if their bonus caps were multiplied by each factor."""
    calc = _calculation(spark, tables_dir, as_of, own_provider)
    return insights.cap_scenarios(calc.tables, calc.market, calc.runs, factors, own_provider)


def bonus_payback(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """The years of margin that each bonus of a date takes to be earned back, beside the period its rule allows."""
    return outcomes.bonus_payback(_calculation(spark, tables_dir, as_of, own_provider))


def calculation_trace(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """Offers and places that each calculation of a date has left after each step."""
    return outcomes.calculation_trace(_calculation(spark, tables_dir, as_of, own_provider))


def bonus_shelf_life(spark: SparkSession, tables_dir: str, first=None, last=None,
                     own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """How many bonuses of a range of dates held their market position, by days since their calculation."""
    t = load_tables(spark, tables_dir)
    market = _ingested_store(spark, t, "shelf-life").market()
    calc = Calculation(t, market, _backfill_runs(t, first, last), own_provider)
    calc.write_lookups()
    return outcomes.bonus_shelf_life(calc)


def offer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history of all market offers, stored as a table partitioned by feed."""
    store = _ingested_store(spark, load_tables(spark, tables_dir), "history")
    path = join_path(store.root, "offer_history")
    history = insights.offer_history(store.market())
    history.write.partitionBy("feed").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


# Export -----------------------------------------------------------------------

@dataclass
class Export:
    """What one export run stored: the files' lines, the archives, the manifest."""

    lines: DataFrame
    bundles: DataFrame
    manifest: DataFrame


def run_export(store: BonusStore, history: DataFrame, tables: Tables) -> Export:
    """Write every campaign's export files and archive, and store what was
    written in a new folder of this run."""
    folder = join_path(store.root, "export_runs", str(new_run_id()))

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return tables.spark.read.schema(df.schema).parquet(join_path(folder, name))

    lines = keep(X.export_csv_lines(X.export_rows(history, tables.tariffs, tables.campaigns)), "lines")
    campaigns = X.latest_dates(history.where("bonuscampaign_id is not null"), ["bonuscampaign_id"])
    bundles = keep(X.write_bundles(lines, campaigns, store.exports_path), "bundles")
    manifest = keep(X.delivery_manifest(bundles, tables.campaigns, tables.recipients), "manifest")
    return Export(lines, bundles, manifest)


def export_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every export file that was written."""
    t = load_tables(spark, tables_dir)
    return run_export(new_store(spark, "csv"), t.bonus_history, t).lines


def export_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    store = new_store(spark, "export")
    return run_export(store, t.bonus_history, t).bundles


def delivery_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    store = new_store(spark, "manifest")
    return run_export(store, t.bonus_history, t).manifest


def run_daily(tables: Tables, store: BonusStore, as_of: dt.date, base_history: DataFrame) -> DataFrame:
    """Ingest new deliveries, calculate and store every bonus for the date,
    bill, then export every campaign from the updated history."""
    run_ingest(tables, store)
    run_calculations(tables, store, C.runs_for(tables, [as_of]))
    history = store.result_history(base=base_history)
    export = run_export(store, history, tables)
    return export.bundles.join(export.manifest.select("bonuscampaign_id", "recipients", "subject"), "bonuscampaign_id", "left").select(
        "bonuscampaign_id", "path", "rows", "recipients", "subject"
    )


def daily_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    store = new_store(spark, "daily")
    return run_daily(t, store, _date(as_of), t.bonus_history)


# Archives and streams -----------------------------------------------------------

def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    from bonusgrid.sources import archives

    t = load_tables(spark, tables_dir)
    root = fresh_subdir(spark, "archives")
    archives.write_feed_archives(t.feed_files, t.feed_lines, root)
    return archives.scan_archives(spark, root, t.feed_files)


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from bonusgrid.streaming import ingest_stream as S

    t = load_tables(spark, tables_dir)
    store = new_store(spark, "stream")
    S.run_ingest_stream(t, store)
    return store.market().snapshots


def calculate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from bonusgrid.streaming import calculate_stream as S

    t = load_tables(spark, tables_dir)
    store = new_store(spark, "calc-stream")
    S.run_calculate_stream(t, store)
    first, last = backfill_dates(t)
    return store.result_history().where(F.col("date_calculated").between(F.lit(first), F.lit(last)))
