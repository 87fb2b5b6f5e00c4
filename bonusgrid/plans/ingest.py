"""Ingest: delivered feed members and lines to clean daily market snapshots.

One snapshot per (feed, snapshot_date), where the feed is the archive name
without ``.zip`` and the snapshot date is the Berlin calendar date of the
delivery. Only the latest delivery of an archive on a date counts. Members
that are not top-level CSVs, lack a required column or hold a malformed line
are kept out and quarantined. Rows are deduplicated on the market key
(consumption, zip, city, rank), keeping the first by member name and line.

Plan shape: member-level tables (files, deliveries, verdicts) are small and
broadcast. The lines are scanned and parsed once, in the JVM, into a staging table
of typed columns; verdicts, quarantine, statistics and snapshots read that. Only
market keys are shuffled to find repeated ones, not the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid import schemas
from bonusgrid.functions import feeds as FF
from bonusgrid.operators.dedup import keep_first, unique_place
from bonusgrid.operators.joins import checked_broadcast
from bonusgrid.session import written_once
from bonusgrid.sources.feed import classified_lines, member_header_binding
from bonusgrid.sources.tables import Tables

MARKET_KEY = ["consumption", "zip", "city", "rank"]


SNAPSHOT_KEY = ["feed", "snapshot_date"]


def feed_tags(feed_files: DataFrame) -> DataFrame:
    """Commodity, customer group and price-basis flag of each archive name."""
    archives = feed_files.select("archive").distinct()
    name = F.col("archive")
    return archives.select(
        "archive", FF.feed_type(name).alias("type"), FF.target_group(name).alias("targetGroup"),
        FF.prices_net(name).alias("pricesNet"),
    )


def delivery_business_date(feed_files: DataFrame) -> DataFrame:
    """One row per delivery: its archive, arrival, Berlin date and whether a
    later delivery of the same archive on the same date supersedes it."""
    deliveries = feed_files.groupBy("delivery_id").agg(
        F.min("archive").alias("archive"), F.max("delivered_at").alias("delivered_at")
    ).withColumn("snapshot_date", FF.business_date(F.col("delivered_at")))
    latest_first = Window.partitionBy("archive", "snapshot_date").orderBy(
        F.col("delivered_at").desc(), F.col("delivery_id").desc()
    )
    return deliveries.withColumn("superseded", F.row_number().over(latest_first) > 1).select(
        "delivery_id", "archive", "delivered_at", "snapshot_date", "superseded"
    )


def parsed_lines(lines: DataFrame, binding: DataFrame) -> DataFrame:
    """Typed ``lines`` of readable members; only malformed ones keep their ``text``."""
    return classified_lines(lines, binding).withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text")))


def _staged(parsed: DataFrame) -> DataFrame:
    return written_once(parsed.withColumn("row", F.monotonically_increasing_id()), "staged-lines")


@dataclass
class Ingest:
    """The ingest plan over one set of feed tables, built step by step; the first step
    that needs lines parses them all into the staging table."""

    tables: Tables
    # Optional (feed, snapshot_date) pairs to ingest; members of other
    # snapshots are dropped before any line is read.
    scope: DataFrame | None = None

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.tables.feed_files

    @cached_property
    def binding(self) -> DataFrame:
        return member_header_binding(self.feed_files)

    @cached_property
    def deliveries(self) -> DataFrame:
        return delivery_business_date(self.feed_files)

    @cached_property
    def current_members(self) -> DataFrame:
        """Data members of each archive's latest delivery per Berlin date."""
        current = self.deliveries.where(~F.col("superseded")).select(
            "delivery_id", "snapshot_date", FF.feed_name(F.col("archive")).alias("feed")
        )
        if self.scope is not None:
            current = current.join(checked_broadcast(self.scope.select("feed", "snapshot_date").distinct()),
                                   ["feed", "snapshot_date"], "left_semi")
        return self.binding.where("is_data").join(checked_broadcast(current), "delivery_id").select(
            "file_id", "member", "archive", "feed", "snapshot_date", "delivery_id", "positions", "missing",
            "header_width",
        )

    @cached_property
    def current_lines(self) -> DataFrame:
        """The staging table: typed lines of the readable current members, copies not
        removed, numbered by ``row``. Only malformed lines keep their ``text``."""
        readable = self.current_members.where(F.size("missing") == 0).select(
            "file_id", F.lit(True).alias("is_data"), "positions", "missing", "header_width"
        )
        return _staged(parsed_lines(self.tables.feed_lines, readable))

    def stage(self, parsed: DataFrame) -> None:
        """Take lines that ``parsed_lines`` gave before, of which only those of current members count."""
        current = checked_broadcast(self.current_members.select("file_id"), bounded_by=self.feed_files)
        self.current_lines = _staged(parsed.join(current, "file_id", "left_semi"))

    @cached_property
    def rejected_by_lines(self) -> DataFrame:
        """Current members holding at least one malformed line (one row each)."""
        return self.current_lines.where(F.col("reason").isNotNull()).select("file_id").distinct()

    @cached_property
    def accepted_members(self) -> DataFrame:
        """Current members without malformed lines; ``member_no`` orders a snapshot's by name."""
        by_name = Window.partitionBy(*SNAPSHOT_KEY).orderBy("member")
        members = self.current_members.where(F.size("missing") == 0)
        rejected = checked_broadcast(self.rejected_by_lines, bounded_by=self.feed_files)
        return members.join(rejected, "file_id", "left_anti").select(
            "file_id", "member", "archive", "feed", "snapshot_date", "delivery_id",
            F.dense_rank().over(by_name).cast("bigint").alias("member_no"),
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Quarantine: a row per malformed line, and one per member whose header
        lacks a required column (null line_no and text)."""
        header_rows = self.current_members.where(F.size("missing") > 0).select(
            "file_id", "member", F.lit(None).cast("bigint").alias("line_no"),
            F.lit("missing_column").alias("reason"), F.lit(None).cast("string").alias("text"),
        )
        members = checked_broadcast(self.current_members.select("file_id", "member"))
        line_rows = (
            self.current_lines.where(F.col("reason").isNotNull())
            .select("file_id", "line_no", "reason", "text")
            .dropDuplicates(["file_id", "line_no"])
            .join(members, "file_id")
            .select("file_id", "member", "line_no", "reason", "text")
        )
        return header_rows.unionByName(line_rows)

    @cached_property
    def accepted_lines(self) -> DataFrame:
        """Good, non-blank lines of accepted members with their snapshot keys."""
        good = self.current_lines.where(~F.col("blank") & F.col("reason").isNull())
        return good.join(checked_broadcast(self.accepted_members, bounded_by=self.feed_files), "file_id")

    @cached_property
    def line_fields(self) -> DataFrame:
        """Every parsed line of any readable data member, one per (file_id, line_no)."""
        readable = self.binding.where(F.col("is_data") & (F.size("missing") == 0))
        lines = classified_lines(self.tables.feed_lines, readable)
        good = lines.where(~F.col("blank") & F.col("reason").isNull())
        return good.select(*schemas.LINE_FIELD_COLUMNS).dropDuplicates(["file_id", "line_no"])

    def first_offers(self, *columns: str) -> DataFrame:
        """One row per snapshot and market key, the first by member, then line,
        with only the ``columns`` asked for: no others are read."""
        rows = self.accepted_lines.select(*SNAPSHOT_KEY, *MARKET_KEY, *columns, "member_no", "line_no", "row")
        order = F.shiftleft("member_no", 32) + F.col("line_no")
        return keep_first(rows, SNAPSHOT_KEY + MARKET_KEY, unique_place(order, F.col("row"))).drop("member_no", "row")

    @cached_property
    def available(self) -> DataFrame:
        """The (feed, snapshot_date) pairs with a snapshot: one accepted line is enough."""
        return self.accepted_lines.select(*SNAPSHOT_KEY).distinct()

    @cached_property
    def deduplicated(self) -> DataFrame:
        """One row per snapshot and market key: the first by member, then line."""
        fields = [c for c in schemas.LINE_FIELD_COLUMNS if c not in ("line_no", *MARKET_KEY)]
        return self.first_offers("archive", *fields)

    @cached_property
    def date_stats(self) -> DataFrame:
        """The date of each snapshot whose rows name a single one, nulls aside."""
        dates = self.deduplicated.where(F.col("date").isNotNull()).select(*SNAPSHOT_KEY, F.col("date").alias("__only_date")).distinct()
        single = dates.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("__dates")).where("__dates = 1").drop("__dates")
        return dates.join(single, SNAPSHOT_KEY)

    @cached_property
    def normalized(self) -> DataFrame:
        """Deduplicated rows with ``raw_date`` kept and ``date`` normalised."""
        only = checked_broadcast(self.date_stats, bounded_by=self.feed_files)
        joined = self.deduplicated.join(only, SNAPSHOT_KEY, "left")
        source = F.coalesce("__only_date", "date")
        return joined.withColumn("raw_date", F.col("date")).withColumn(
            "date", FF.normalize_export_date(source)
        ).drop("__only_date")

    @cached_property
    def snapshots(self) -> DataFrame:
        """The market snapshots: 17 columns behind (feed, snapshot_date)."""
        tagged = self.normalized.withColumns({
            "type": FF.feed_type(F.col("archive")),
            "targetGroup": FF.target_group(F.col("archive")),
            "pricesNet": FF.prices_net(F.col("archive")),
            "kwhRate": F.col("kwhRate") / F.lit(100),
        })
        return tagged.select(*schemas.SNAPSHOT_COLUMNS)

    def snapshot_rows(self) -> DataFrame:
        """Rows per stored snapshot and the delivery it came from."""
        counts = self.deduplicated.groupBy(*SNAPSHOT_KEY).count()
        current = self.deliveries.where(~F.col("superseded")).select(
            FF.feed_name(F.col("archive")).alias("feed"), "snapshot_date", "delivery_id"
        )
        return counts.join(checked_broadcast(current), SNAPSHOT_KEY).select(
            "feed", "snapshot_date", "delivery_id", F.col("count").alias("rows")
        )


def feed_line_fields(tables: Tables) -> DataFrame:
    return Ingest(tables).line_fields


def header_binding(tables: Tables) -> DataFrame:
    return Ingest(tables).binding.select("file_id", "is_data", "basis", "positions", "missing")


def export_date_normalize(tables: Tables) -> DataFrame:
    """Per snapshot and distinct raw date (null included): the converted date
    and how many deduplicated rows carry that raw value."""
    norm = Ingest(tables).normalized
    return norm.groupBy("feed", "snapshot_date", "raw_date", "date").agg(F.count(F.lit(1)).alias("rows")).select(
        "feed", "snapshot_date", "raw_date", "date", "rows"
    )


def market_key_duplicates(tables: Tables) -> DataFrame:
    """Market keys offered by more than one line of a snapshot's input, with the
    line the snapshot keeps (first by member name, then line)."""
    lines = Ingest(tables).accepted_lines
    grouped = lines.groupBy(*SNAPSHOT_KEY, *MARKET_KEY).agg(
        F.count_distinct("file_id", "line_no").alias("copies"),
        F.min_by(F.struct("file_id", "line_no"), F.struct("member", "line_no")).alias("__kept"),
    )
    return grouped.where(F.col("copies") > 1).select(
        *SNAPSHOT_KEY, *MARKET_KEY, "copies",
        F.col("__kept.file_id").alias("kept_file_id"), F.col("__kept.line_no").alias("kept_line_no"),
    )


def feed_delivery_status(tables: Tables) -> DataFrame:
    """Per feed and Berlin date: the delivery used, how many arrived, and what
    became of the used delivery's members and lines."""
    ing = Ingest(tables)
    deliveries = ing.deliveries.withColumn("feed", FF.feed_name(F.col("archive")))
    per_day = deliveries.groupBy("feed", "snapshot_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.when(~F.col("superseded"), F.col("delivery_id"))).alias("delivery_id"),
    )
    members = ing.current_members.groupBy("feed", "snapshot_date").agg(F.count(F.lit(1)).alias("members"))
    rejected_ids = ing.current_members.where(F.size("missing") > 0).select("file_id").unionByName(
        ing.rejected_by_lines
    ).distinct()
    rejected = ing.current_members.join(checked_broadcast(rejected_ids), "file_id").groupBy(
        "feed", "snapshot_date"
    ).agg(F.count(F.lit(1)).alias("rejected_members"))
    lines = (
        ing.accepted_lines.select("feed", "snapshot_date", "file_id", "line_no").distinct()
        .groupBy("feed", "snapshot_date").agg(F.count(F.lit(1)).alias("lines"))
    )
    rows = ing.deduplicated.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("snapshot_rows"))
    out = per_day
    for part in (members, rejected, lines, rows):
        out = out.join(part, SNAPSHOT_KEY, "left")
    return out.select(
        "feed", "snapshot_date", "delivery_id", "deliveries",
        F.coalesce("members", F.lit(0)).alias("members"),
        F.coalesce("rejected_members", F.lit(0)).alias("rejected_members"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("snapshot_rows", F.lit(0)).alias("snapshot_rows"),
    )


# Reference SQL (DuckDB) of the feed-level queries.
FEED_TAGS_SQL = """
SELECT archive,
  CASE WHEN archive LIKE '%Strom%' THEN 'Strom' ELSE 'Gas' END AS type,
  CASE WHEN archive LIKE '%Gewerbe%' THEN 'Gewerbe' WHEN archive LIKE '%Privat%' THEN 'Privat'
       WHEN archive LIKE '%Heiz%' THEN 'Heiz' END AS targetGroup,
  CASE WHEN archive LIKE '%Gewerbe%' THEN TRUE WHEN archive LIKE '%Privat%' OR archive LIKE '%Heiz%' THEN FALSE END AS pricesNet
FROM (SELECT DISTINCT archive FROM feed_files)
"""

DELIVERY_BUSINESS_DATE_SQL = """
WITH d AS (
  SELECT delivery_id, min(archive) AS archive, max(delivered_at) AS delivered_at FROM feed_files GROUP BY delivery_id
), b AS (
  SELECT *, CAST(timezone('Europe/Berlin', delivered_at) AS DATE) AS snapshot_date FROM d
)
SELECT delivery_id, archive, delivered_at, snapshot_date,
  row_number() OVER (PARTITION BY archive, snapshot_date ORDER BY delivered_at DESC, delivery_id DESC) > 1 AS superseded
FROM b
"""
