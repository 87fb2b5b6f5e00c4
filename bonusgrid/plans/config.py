"""Configuration lookups of a bonus calculation, for many runs at once.

A *run* is one calculation on one business date, keyed by ``RUN_KEYS``. Every
lookup joins the configuration tables to the runs, so a single plan serves
one calculation, all calculations of a day, or a backfill over many days.
Configuration tables are small; they are broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.functions.feeds import calculation_commodity, feed_name
from bonusgrid.operators.joins import DATES, checked_broadcast
from bonusgrid.sources.tables import Tables

RUN_KEYS = ["as_of", "bonuscalculation1_id"]

RULE_COLUMNS = [
    "consumption_from", "consumption_until", "handle_area_types_diff", "area_type", "abssteps",
    "max_bonus_sum_percentage", "max_bonus_sum_abs", "max_bonus_nc_abs", "max_bonus_nc_percentage",
    "min_bonus_ib_abs", "max_bonus_ib_abs", "lowest_rank", "highest_rank", "maxamortisation",
]
TARIFF_COLUMNS = [
    "pid", "area_collection", "basicrate", "basicrate_margin", "kwhrate", "kwhrate_margin",
    "consumption_from", "consumption_until",
]
PROVISION_COLUMNS = ["consumption_from", "consumption_until", "costmodelprovision_oneoff", "costmodelprovision_pa"]


def runs_for(tables: Tables, dates: Iterable[dt.date] | DataFrame, calculation_ids: Iterable[int] | None = None) -> DataFrame:
    """Runs for the given business dates and calculations (all when None),
    with each calculation's parameters. ``dates`` is a list of dates for every
    calculation, or a DataFrame of (feed, as_of) pairs."""
    calcs = tables.calculations
    if calculation_ids is not None:
        calcs = calcs.where(F.col("bonuscalculation1_id").isin(list(calculation_ids)))
    calcs = calcs.select(
        "bonuscalculation1_id", "bonuscampaign_id", "marketdata_ending", "handle_area_types_diff",
        "product_ext_name", "costmodelinternal_name", "costmodelprovision_name", "suffix",
        feed_name(F.col("marketdata_ending")).alias("feed"),
        calculation_commodity(F.col("marketdata_ending")).alias("commodity"),
    )
    if isinstance(dates, DataFrame):
        # Dates per feed: each calculation runs on the dates of its feed.
        per_feed = checked_broadcast(dates.select("feed", F.col("as_of").cast("date").alias("as_of")).distinct())
        # Their number is unknown here, so nothing derived from these runs counts as small.
        as_of = F.col("as_of").alias("as_of", metadata={DATES: 1 << 40})
        return calcs.join(per_feed, "feed").select(as_of, *calcs.columns)
    dates = list(dates)
    # Every calculation on every date: a literal array exploded per calculation.
    day_list = F.array(*[F.lit(d).cast("date") for d in dates])
    as_of = F.col("as_of").alias("as_of", metadata={DATES: len(dates)})
    return calcs.select(F.explode(day_list).alias("as_of"), *calcs.columns).select(as_of, *calcs.columns)


def valid_on(as_of, start: str, end: str):
    """``start <= as_of <= end``, both inclusive; a null bound never matches."""
    return (F.col(start) <= as_of) & (as_of <= F.col(end))


def rule_lookup(tables: Tables, runs: DataFrame) -> DataFrame:
    """Distinct market rules of each run's calculation, with no date filter."""
    calc = checked_broadcast(runs.select(*RUN_KEYS, "handle_area_types_diff"))
    rules = tables.market_rules.drop("handle_area_types_diff") if "handle_area_types_diff" in tables.market_rules.columns \
        else tables.market_rules
    return rules.join(calc, "bonuscalculation1_id").select(*RUN_KEYS, *RULE_COLUMNS).distinct()


def tariff_lookup(tables: Tables, runs: DataFrame) -> DataFrame:
    """Own tariffs named by each run's product, of its commodity, valid on its date."""
    r = checked_broadcast(runs.select(*RUN_KEYS, "product_ext_name", "commodity"))
    t = tables.tariffs
    joined = t.join(r, (t["tariff_name"] == r["product_ext_name"]) & (t["type"] == r["commodity"]))
    return joined.where(valid_on(F.col("as_of"), "available_bonus_from", "available_bonus_until")).select(
        *RUN_KEYS, *TARIFF_COLUMNS
    )


def internal_cost_pick(tables: Tables, runs: DataFrame) -> DataFrame:
    """The one internal cost row of each run: valid on its date, latest
    ``validfrom``, then smallest one-off, then smallest yearly cost, nulls last.
    Runs without a valid row get none (the calculation fails for them)."""
    r = checked_broadcast(runs.select(*RUN_KEYS, "costmodelinternal_name"))
    c = tables.cost_internal.join(r, "costmodelinternal_name").where(
        valid_on(F.col("as_of"), "costmodelinternal_bonus_validfrom", "costmodelinternal_bonus_validuntil")
    )
    first = Window.partitionBy(*RUN_KEYS).orderBy(
        F.col("costmodelinternal_bonus_validfrom").desc_nulls_last(),
        F.col("costmodelinternal_oneoff").asc_nulls_last(),
        F.col("costmodelinternal_pa").asc_nulls_last(),
    )
    return c.withColumn("__rn", F.row_number().over(first)).where("__rn = 1").select(
        *RUN_KEYS, "costmodelinternal_oneoff", "costmodelinternal_pa"
    )


def provision_lookup(tables: Tables, runs: DataFrame) -> DataFrame:
    """Commission bands of each run's provision model valid on its date."""
    r = checked_broadcast(runs.select(*RUN_KEYS, "costmodelprovision_name"))
    p = tables.cost_provision.join(r, "costmodelprovision_name").where(
        valid_on(F.col("as_of"), "costmodelprovision_bonus_validfrom", "costmodelprovision_bonus_validuntil")
    )
    return p.select(*RUN_KEYS, *PROVISION_COLUMNS)


def area_lookup_by_commodity(tables: Tables, dates: DataFrame) -> DataFrame:
    """Places served per (commodity, as_of): every area_places row of a
    collection of that commodity valid on the date; repeats multiply."""
    coll = tables.area_collections
    d = checked_broadcast(dates.select("as_of", "commodity").distinct())
    valid = coll.join(d, coll["type"] == d["commodity"]).where(
        valid_on(F.col("as_of"), "available_bonus_from", "available_bonus_until")
    ).select("as_of", "commodity", "area_collection")
    return tables.area_places.join(checked_broadcast(valid), "area_collection").select(
        "as_of", "commodity", "zip", "city", "area_collection", "area_type"
    )


def collection_places(tables: Tables) -> DataFrame:
    """Every area_places row with the commodity and the period of its collection; a
    collection listed twice repeats its places."""
    collections = tables.area_collections.select(
        "area_collection", F.col("type").alias("commodity"), "available_bonus_from", "available_bonus_until")
    return tables.area_places.select("zip", "city", "area_collection", "area_type").join(
        checked_broadcast(collections), "area_collection")


def offered_collections(tables: Tables, runs: DataFrame) -> DataFrame:
    """The (commodity, area_collection) pairs that the runs' products have tariffs for, on whatever date."""
    products = runs.select(F.col("product_ext_name").alias("tariff_name"), "commodity").distinct()
    return tables.tariffs.select("tariff_name", F.col("type").alias("commodity"), "area_collection").join(
        checked_broadcast(products), ["tariff_name", "commodity"]).select("commodity", "area_collection").distinct()


def area_lookup(tables: Tables, runs: DataFrame) -> DataFrame:
    """Places served by each run's commodity on its date."""
    areas = area_lookup_by_commodity(tables, runs)
    r = checked_broadcast(runs.select(*RUN_KEYS, "commodity"))
    return areas.join(r, ["as_of", "commodity"]).select(*RUN_KEYS, "zip", "city", "area_collection", "area_type")


def typed_rules(rules: DataFrame) -> DataFrame:
    """Per run: whether any rule names an area type (then types must match)."""
    return rules.groupBy(*RUN_KEYS).agg(F.max(F.col("area_type").isNotNull()).alias("typed"))


def snapshot_choice(available: DataFrame, runs: DataFrame) -> DataFrame:
    """The snapshot date each run reads: its own date if its feed has a
    snapshot then, else the previous day's, else null."""
    # A snapshot serves its own date and the next; the newer one wins.
    serves = F.explode(F.array("snapshot_date", F.date_add("snapshot_date", 1)))
    newest = available.select("feed", "snapshot_date", serves.alias("as_of")).groupBy("feed", "as_of").agg(
        F.max("snapshot_date").alias("snapshot_date"))
    return runs.select("feed", "as_of").distinct().join(checked_broadcast(newest), ["feed", "as_of"], "left")


# Reference SQL (DuckDB) for the default lookups: calculation 5003 on 2026-11-03.
# Doubles pass through a NaN-to-NULL guard, as the loaders do.
AREA_LOOKUP_SQL = """
SELECT p.zip, p.city, p.area_collection, p.area_type
FROM area_places p JOIN area_collections c ON p.area_collection = c.area_collection
WHERE c.type = 'Strom' AND c.available_bonus_from <= DATE '2026-11-03' AND DATE '2026-11-03' <= c.available_bonus_until
"""

RULE_LOOKUP_SQL = """
SELECT DISTINCT r.consumption_from, r.consumption_until, c.handle_area_types_diff, r.area_type,
  CASE WHEN isnan(r.abssteps) THEN NULL ELSE r.abssteps END AS abssteps,
  CASE WHEN isnan(r.max_bonus_sum_percentage) THEN NULL ELSE r.max_bonus_sum_percentage END AS max_bonus_sum_percentage,
  CASE WHEN isnan(r.max_bonus_sum_abs) THEN NULL ELSE r.max_bonus_sum_abs END AS max_bonus_sum_abs,
  CASE WHEN isnan(r.max_bonus_nc_abs) THEN NULL ELSE r.max_bonus_nc_abs END AS max_bonus_nc_abs,
  CASE WHEN isnan(r.max_bonus_nc_percentage) THEN NULL ELSE r.max_bonus_nc_percentage END AS max_bonus_nc_percentage,
  CASE WHEN isnan(r.min_bonus_ib_abs) THEN NULL ELSE r.min_bonus_ib_abs END AS min_bonus_ib_abs,
  CASE WHEN isnan(r.max_bonus_ib_abs) THEN NULL ELSE r.max_bonus_ib_abs END AS max_bonus_ib_abs,
  r.lowest_rank, r.highest_rank,
  CASE WHEN isnan(r.maxamortisation) THEN NULL ELSE r.maxamortisation END AS maxamortisation
FROM market_rules r JOIN calculations c ON r.bonuscalculation1_id = c.bonuscalculation1_id
WHERE r.bonuscalculation1_id = 5003
"""

TARIFF_LOOKUP_SQL = """
SELECT t.pid, t.area_collection,
  CASE WHEN isnan(t.basicrate) THEN NULL ELSE t.basicrate END AS basicrate,
  CASE WHEN isnan(t.basicrate_margin) THEN NULL ELSE t.basicrate_margin END AS basicrate_margin,
  CASE WHEN isnan(t.kwhrate) THEN NULL ELSE t.kwhrate END AS kwhrate,
  CASE WHEN isnan(t.kwhrate_margin) THEN NULL ELSE t.kwhrate_margin END AS kwhrate_margin,
  t.consumption_from, t.consumption_until
FROM tariffs t JOIN calculations c ON c.product_ext_name = t.tariff_name
WHERE c.bonuscalculation1_id = 5003
  AND t.type = CASE WHEN c.marketdata_ending LIKE 'Strom%' THEN 'Strom' ELSE 'Gas' END
  AND t.available_bonus_from <= DATE '2026-11-03' AND DATE '2026-11-03' <= t.available_bonus_until
"""

PROVISION_LOOKUP_SQL = """
SELECT p.consumption_from, p.consumption_until,
  CASE WHEN isnan(p.costmodelprovision_oneoff) THEN NULL ELSE p.costmodelprovision_oneoff END AS costmodelprovision_oneoff,
  CASE WHEN isnan(p.costmodelprovision_pa) THEN NULL ELSE p.costmodelprovision_pa END AS costmodelprovision_pa
FROM cost_provision p JOIN calculations c ON p.costmodelprovision_name = c.costmodelprovision_name
WHERE c.bonuscalculation1_id = 5003
  AND p.costmodelprovision_bonus_validfrom <= DATE '2026-11-03' AND DATE '2026-11-03' <= p.costmodelprovision_bonus_validuntil
"""

INTERNAL_COST_PICK_SQL = """
SELECT oneoff AS costmodelinternal_oneoff, pa AS costmodelinternal_pa FROM (
  SELECT i.costmodelinternal_bonus_validfrom AS vf,
    CASE WHEN isnan(i.costmodelinternal_oneoff) THEN NULL ELSE i.costmodelinternal_oneoff END AS oneoff,
    CASE WHEN isnan(i.costmodelinternal_pa) THEN NULL ELSE i.costmodelinternal_pa END AS pa
  FROM cost_internal i JOIN calculations c ON i.costmodelinternal_name = c.costmodelinternal_name
  WHERE c.bonuscalculation1_id = 5003
    AND i.costmodelinternal_bonus_validfrom <= DATE '2026-11-03' AND DATE '2026-11-03' <= i.costmodelinternal_bonus_validuntil
) ORDER BY vf DESC, oneoff ASC NULLS LAST, pa ASC NULLS LAST LIMIT 1
"""
