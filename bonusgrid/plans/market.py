"""Market monitoring over the ingested snapshots, and the calculation's view of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.plans.calculate import DEFAULT_OWN_PROVIDER, Market
from bonusgrid.functions.feeds import feed_name
from bonusgrid.plans.ingest import Ingest, MARKET_KEY, SNAPSHOT_KEY, delivery_business_date
from bonusgrid.operators.joins import checked_broadcast, join_null_safe
from bonusgrid.sources.tables import Tables


def derived_market(tables: Tables, scope: DataFrame | None = None) -> Market:
    """Snapshots computed from the feed tables on the fly (no store needed),
    optionally only those of the (feed, snapshot_date) pairs in ``scope``."""
    ing = Ingest(tables, scope)
    available = ing.deduplicated.select("feed", "snapshot_date").distinct()
    return Market(snapshots=ing.snapshots, available=available)


def competitor_best_offer(snapshots: DataFrame, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """Per snapshot, place and level: the best-ranked competitor rows, ties kept."""
    comp = snapshots.where(~F.col("provider").eqNullSafe(F.lit(own_provider)))
    w = Window.partitionBy("feed", "snapshot_date", "consumption", "zip", "city")
    return comp.withColumn("__min", F.min("rank").over(w)).where(F.col("rank") == F.col("__min")).select(
        "feed", "snapshot_date", "consumption", "zip", "city", "rank", "provider", "tariffName", "priceSumNet"
    )


def provider_positions(snapshots: DataFrame) -> DataFrame:
    """Per snapshot and provider: positions, first ranks and distinct places.

    Grouped by provider with map-side partial aggregation, so a provider that
    holds a large share of all offers does not land on one reducer whole;
    places are counted with a second grouping on (provider, place).
    """
    keys = ["feed", "snapshot_date", "provider"]
    counts = snapshots.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("firsts"),
    )
    places = (
        snapshots.select(*keys, F.struct("zip", "city").alias("__place")).distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("places"))
    )
    return join_null_safe(counts, places, keys).select(*keys, "positions", "firsts", "places")


def market_price_quantiles(snapshots: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate price quartiles per snapshot and level (Greenwald-Khanna
    sketches merged map-side; rank error at most offers/accuracy, i.e. 0.1 %
    of the group, well inside a 1 % monitoring tolerance)."""
    return snapshots.groupBy("feed", "snapshot_date", "consumption").agg(
        F.count("priceSumNet").alias("offers"),
        F.percentile_approx("priceSumNet", [0.25, 0.5, 0.75], accuracy).alias("__q"),
    ).select(
        "feed", "snapshot_date", "consumption", "offers",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
    )


def distinct_places_approx(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, approximate distinct places and providers per snapshot (HyperLogLog++)."""
    place = F.concat_ws("\u0001", F.coalesce(F.concat(F.lit("v"), "zip"), F.lit("n")),
                        F.coalesce(F.concat(F.lit("v"), "city"), F.lit("n")))
    agg = snapshots.groupBy("feed", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(place, rsd).alias("places"),
        F.approx_count_distinct("provider", rsd).alias("providers"),
    )
    return agg.select(
        "feed", "snapshot_date", "rows",
        F.least("places", "rows").alias("places"), F.least("providers", "rows").alias("providers"),
    )


def best_prices(snapshots: DataFrame, feed: str, date) -> DataFrame:
    """Per (consumption, zip, city) of one snapshot: the price of the lowest
    rank, the smallest price among tied ranks."""
    snap = snapshots.where((F.col("feed") == feed) & (F.col("snapshot_date") == F.lit(date).cast("date")))
    best = snap.groupBy("consumption", "zip", "city").agg(F.min(F.struct("rank", "priceSumNet")).alias("__b"))
    return best.select("consumption", "zip", "city", F.col("__b.priceSumNet").alias("best"))


def market_price_changes(snapshots: DataFrame, feed: str, from_date, to_date) -> DataFrame:
    """Best price per place and level on two snapshot dates, and the change."""
    old = best_prices(snapshots, feed, from_date).withColumnRenamed("best", "old_best").withColumn("__old", F.lit(True))
    new = best_prices(snapshots, feed, to_date).withColumnRenamed("best", "new_best")
    keys = ["consumption", "zip", "city"]
    renamed = new.withColumnsRenamed({k: f"__n_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & old[k].eqNullSafe(renamed[f"__n_{k}"])
    joined = old.join(renamed, cond, "full_outer")
    return joined.select(
        F.lit(feed).alias("feed"),
        *[F.when(F.col("__old").isNotNull(), F.col(k)).otherwise(F.col(f"__n_{k}")).alias(k) for k in keys],
        "old_best", "new_best", (F.col("new_best") - F.col("old_best")).alias("delta"),
    )


def run_scope(runs: DataFrame) -> DataFrame:
    """The (feed, snapshot_date) pairs runs can read: their date and the day before."""
    return runs.select("feed", F.col("as_of").alias("snapshot_date")).unionByName(
        runs.select("feed", F.date_sub("as_of", 1).alias("snapshot_date"))
    ).distinct()


def delivered_dates(tables: Tables) -> DataFrame:
    """The (feed, snapshot_date) pairs that deliveries exist for."""
    return delivery_business_date(tables.feed_files).where(~F.col("superseded")).select(
        feed_name(F.col("archive")).alias("feed"), "snapshot_date")


def snapshot_dates(snapshots_available: DataFrame, feed: str) -> DataFrame:
    return snapshots_available.where(F.col("feed") == feed).agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")
    )


__all__ = [
    "derived_market", "competitor_best_offer", "provider_positions", "market_price_quantiles",
    "distinct_places_approx", "market_price_changes", "MARKET_KEY", "SNAPSHOT_KEY", "checked_broadcast",
]
