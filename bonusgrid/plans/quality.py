"""Checks around a calculation: coverage, preflight, configuration fan-out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.functions.rounding import round_up, row_max
from bonusgrid.operators.joins import checked_broadcast, join_null_safe
from bonusgrid.plans import config as C
from bonusgrid.plans.calculate import Calculation
from bonusgrid.plans.config import RUN_KEYS
from bonusgrid.sources.tables import Tables

COMMODITIES = ["Strom", "Gas"]


def bonus_to_match_best(own_price: DataFrame) -> DataFrame:
    """Per product, place and level: the best-ranked offers and the bonus that
    matches them, rounded up to the rule's step; no cap or margin applies."""
    w = Window.partitionBy(*RUN_KEYS, "pid", "zip", "city", "consumption")
    best = own_price.withColumn("__min", F.min("rank").over(w)).where(F.col("rank") == F.col("__min"))
    need = round_up(row_max(F.col("own_price") - F.col("priceSumNet"), F.lit(0.0)), F.col("abssteps"))
    return best.select("pid", "zip", "city", "consumption", "rank", "priceSumNet", "own_price",
                       need.alias("bonus_needed"))


def own_price_position(own_price: DataFrame) -> DataFrame:
    """Per product, place, level and own price: how many distinct ranks are
    offered and how many of them are strictly cheaper than the own price."""
    keys = ["pid", "zip", "city", "consumption", "own_price"]
    return own_price.groupBy(*RUN_KEYS, *keys).agg(
        F.count_distinct(F.when(F.col("priceSumNet") < F.col("own_price"), F.col("rank"))).alias("cheaper"),
        F.count_distinct("rank").alias("offers"),
    ).select(*keys, "cheaper", "offers")


def uncovered_places(calc: Calculation) -> DataFrame:
    """Served places with a tariff but no bonus band, and why: no competitor
    offers there, offers but no rule for any of them, or no winner."""
    places = calc.areas.join(
        checked_broadcast(calc.tariffs.select(*RUN_KEYS, "area_collection").distinct()), RUN_KEYS + ["area_collection"],
        "left_semi",
    ).select(*RUN_KEYS, "zip", "city", "area_collection").distinct()
    banded = calc.bands.select(*RUN_KEYS, "zip", "city").distinct()
    missing = join_null_safe(places, banded, RUN_KEYS + ["zip", "city"], "left_anti")
    offered = calc.offers.select(*RUN_KEYS, "zip", "city").distinct().withColumn("__offers", F.lit(True))
    ruled = calc.rule_attach.where(F.col("rule_until").isNotNull()).select(*RUN_KEYS, "zip", "city").distinct() \
        .withColumn("__ruled", F.lit(True))
    out = join_null_safe(missing, offered, RUN_KEYS + ["zip", "city"], "left")
    out = join_null_safe(out, ruled, RUN_KEYS + ["zip", "city"], "left")
    reason = (
        F.when(F.col("__offers").isNull(), F.lit("no_offers"))
        .when(F.col("__ruled").isNull(), F.lit("no_rule"))
        .otherwise(F.lit("no_winner"))
    )
    return out.select("zip", "city", "area_collection", reason.alias("reason"))


def calculation_preflight(calc: Calculation) -> DataFrame:
    """Per calculation and date: which inputs exist, and whether it will fail."""
    runs = calc.runs_with_snapshot

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias(name))

    rules = calc.rules.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("rules"), F.max(F.col("area_type").isNotNull()).alias("typed_rules")
    )
    parts = [
        rules,
        count_of(calc.tariffs, "tariffs"),
        calc.internal_cost.select(*RUN_KEYS, F.lit(True).alias("internal_cost")),
        count_of(calc.provisions, "provision_bands"),
        count_of(calc.areas, "places"),
    ]
    out = runs.select(*RUN_KEYS, "snapshot_date")
    for p in parts:
        out = out.join(checked_broadcast(p), RUN_KEYS, "left")
    cost = F.coalesce("internal_cost", F.lit(False))
    return out.select(
        "bonuscalculation1_id", "snapshot_date",
        F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
        F.coalesce("typed_rules", F.lit(False)).alias("typed_rules"),
        F.coalesce("tariffs", F.lit(0)).cast("bigint").alias("tariffs"),
        cost.alias("internal_cost"),
        F.coalesce("provision_bands", F.lit(0)).cast("bigint").alias("provision_bands"),
        F.coalesce("places", F.lit(0)).cast("bigint").alias("places"),
        (F.col("snapshot_date").isNull() | ~cost).alias("will_fail"),
    )


def rule_band_gaps(market_rules: DataFrame) -> DataFrame:
    """Gaps and overlaps between neighbouring rule bands of a calculation and
    area type (null is its own group), ordered by band end, then start."""
    rules = market_rules.distinct()
    w = Window.partitionBy("bonuscalculation1_id", "area_type").orderBy(
        F.col("consumption_until").asc_nulls_first(), F.col("consumption_from").asc_nulls_first()
    )
    pairs = rules.select(
        "bonuscalculation1_id", "area_type",
        F.col("consumption_until").alias("prev_until"),
        F.lead("consumption_from").over(w).alias("next_from"),
    ).where(F.col("next_from").isNotNull())
    gap = pairs.where(F.col("next_from") > F.col("prev_until") + 1).select(
        "bonuscalculation1_id", "area_type", F.lit("gap").alias("kind"),
        (F.col("prev_until") + 1).alias("range_from"), (F.col("next_from") - 1).alias("range_until"),
    )
    overlap = pairs.where(F.col("next_from") <= F.col("prev_until")).select(
        "bonuscalculation1_id", "area_type", F.lit("overlap").alias("kind"),
        F.col("next_from").alias("range_from"), F.col("prev_until").alias("range_until"),
    )
    return gap.unionByName(overlap)


def place_collection_fanout(tables: Tables, as_of: dt.date) -> DataFrame:
    """Places served by more than one valid collection of a commodity."""
    spark = tables.spark
    dates = spark.createDataFrame([(as_of, c) for c in COMMODITIES], "as_of date, commodity string")
    areas = C.area_lookup_by_commodity(tables, dates)
    grouped = areas.groupBy("commodity", "zip", "city").agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("area_collection")).alias("collections")
    )
    return grouped.where(F.col("rows") > 1)


def pid_fanout(tariffs: DataFrame) -> DataFrame:
    """Product ids used by several tariff rows, which multiply export rows."""
    grouped = tariffs.groupBy("pid").agg(
        F.count(F.lit(1)).alias("tariff_rows"),
        F.array_sort(F.collect_set("tariff_name")).alias("names"),
        F.count_distinct("area_collection").alias("collections"),
    )
    return grouped.where(F.col("tariff_rows") > 1)


# Reference SQL (DuckDB) of the configuration checks (as_of 2026-11-03).
PID_FANOUT_SQL = """
SELECT pid, count(*) AS tariff_rows, list_sort(list_distinct(list(tariff_name))) AS names,
  count(DISTINCT area_collection) AS collections
FROM tariffs GROUP BY pid HAVING count(*) > 1
"""

PLACE_COLLECTION_FANOUT_SQL = """
SELECT c.type AS commodity, p.zip, p.city, count(*) AS rows,
  list_sort(list_distinct(list(p.area_collection))) AS collections
FROM area_places p JOIN area_collections c ON p.area_collection = c.area_collection
WHERE c.type IN ('Strom', 'Gas')
  AND c.available_bonus_from <= DATE '2026-11-03' AND DATE '2026-11-03' <= c.available_bonus_until
GROUP BY c.type, p.zip, p.city HAVING count(*) > 1
"""

RULE_BAND_GAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM market_rules),
w AS (
  SELECT bonuscalculation1_id, area_type, consumption_until AS prev_until,
    lead(consumption_from) OVER (PARTITION BY bonuscalculation1_id, area_type
                                 ORDER BY consumption_until, consumption_from) AS next_from
  FROM r
)
SELECT bonuscalculation1_id, area_type, 'gap' AS kind, prev_until + 1 AS range_from, next_from - 1 AS range_until
FROM w WHERE next_from > prev_until + 1
UNION ALL
SELECT bonuscalculation1_id, area_type, 'overlap' AS kind, next_from AS range_from, prev_until AS range_until
FROM w WHERE next_from <= prev_until
"""
