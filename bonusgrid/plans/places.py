"""Places that the market data lost from one day to the next, or spells differently from the places served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.functions.feeds import feed_type
from bonusgrid.operators.joins import checked_broadcast, join_null_safe
from bonusgrid.plans.ingest import SNAPSHOT_KEY, Ingest
from bonusgrid.plans.market import delivered_dates
from bonusgrid.session import written_once
from bonusgrid.sources.tables import Tables

LEVEL = ["consumption", "zip", "city"]
MEANT = ["meant_zip", "meant_city"]


def _one_spaced(text: Column) -> Column:
    """``text`` without outer blanks; inner runs of spaces, tabs and no-break spaces become one space."""
    return F.btrim(F.regexp_replace(text, r"[ \t\u00A0]+", " "), F.lit(" "))


def with_place_meant(df: DataFrame) -> DataFrame:
    """``df`` with its ``zip`` and ``city`` in a form that is equal for all spellings of a place.

    Blanks and the city's case don't count, and a postcode of one to four digits
    has lost its leading zeros. Accents and everything else count.
    """
    code = _one_spaced(F.col("zip"))
    return df.withColumns({
        "meant_zip": F.when(code.rlike(r"^[0-9]{1,4}\z"), F.lpad(code, 5, "0")).otherwise(code),
        "meant_city": F.lower(_one_spaced(F.col("city"))),
    })


def place_repairs(offers: DataFrame, tables: Tables) -> DataFrame:
    """Market places that no calculation finds as they are spelled, with each served
    place that they mean, and the number of ``offers`` and ``snapshots`` concerned.

    Offers are counted per place before anything is joined, so no join grows with
    the market. Places without a postcode or town mean nothing.
    """
    served = tables.area_places.join(
        checked_broadcast(tables.area_collections.select("area_collection", "type").distinct()), "area_collection").where(
        "zip IS NOT NULL AND city IS NOT NULL").select("type", "zip", "city").distinct()
    listed = offers.where("zip IS NOT NULL AND city IS NOT NULL").groupBy(*SNAPSHOT_KEY, "zip", "city").agg(
        F.count("*").alias("offers")).groupBy("feed", "zip", "city").agg(
        F.sum("offers").alias("offers"), F.count("*").alias("snapshots")).withColumn("type", feed_type(F.col("feed")))
    unknown = listed.join(checked_broadcast(served), ["type", "zip", "city"], "left_anti")
    meant = with_place_meant(served).withColumnsRenamed({"zip": "served_zip", "city": "served_city"})
    return with_place_meant(unknown).join(checked_broadcast(meant), ["type", *MEANT]).select(
        "feed", "zip", "city", "served_zip", "served_city", "offers", "snapshots")


def previous_snapshots(delivered: DataFrame, available: DataFrame) -> DataFrame:
    """Each delivered (feed, snapshot_date) with ``previous_date``, the feed's latest
    snapshot before it; days before a feed's first snapshot are left out."""
    earlier = Window.partitionBy("feed").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    stored = available.withColumn("stored", F.lit(True))
    return delivered.join(stored, SNAPSHOT_KEY, "left").withColumn(
        "previous_date", F.max(F.when(F.col("stored"), F.col("snapshot_date"))).over(earlier)).where(
        "previous_date IS NOT NULL").select(*SNAPSHOT_KEY, "previous_date")


def snapshot_losses(ingest: Ingest) -> DataFrame:
    """Places and consumption levels that a feed's previous snapshot had and a day's
    delivery lacks in any spelling, with the rejected member that holds them.

    ``file_id`` is null where no rejected member of the delivery does: then the
    market data itself no longer has the place. Every line is parsed once; the
    comparison only moves places and levels, not offers.
    """
    levels = written_once(
        with_place_meant(ingest.first_offers().groupBy(*SNAPSHOT_KEY, *LEVEL).agg(F.count("*").alias("offers"))), "levels")
    days = previous_snapshots(delivered_dates(ingest.tables), levels.select(*SNAPSHOT_KEY).distinct())
    before = levels.where("zip IS NOT NULL AND city IS NOT NULL").withColumnRenamed("snapshot_date", "previous_date").join(
        checked_broadcast(days, bounded_by=ingest.feed_files), ["feed", "previous_date"])
    meaning = [*SNAPSHOT_KEY, "consumption", *MEANT]
    lost = join_null_safe(before, levels.select(*meaning), meaning, "left_anti")

    members = checked_broadcast(ingest.current_members.select("file_id", *SNAPSHOT_KEY).join(
        ingest.rejected_by_lines, "file_id"), bounded_by=ingest.feed_files)
    rejected = with_place_meant(ingest.current_lines.where(~F.col("blank") & F.col("reason").isNull()).select(
        "file_id", *LEVEL).join(members, "file_id")).groupBy(*meaning).agg(F.min("file_id").alias("file_id"))
    return join_null_safe(lost, rejected, meaning, "left").select(
        *SNAPSHOT_KEY, "previous_date", *LEVEL, "offers", "file_id")
