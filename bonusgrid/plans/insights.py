"""What calculated bonuses answer, reach and would cost, and how market prices moved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.operators.joins import checked_broadcast, join_null_safe
from bonusgrid.plans import config as C
from bonusgrid.plans.calculate import BAND_COLUMNS, DEFAULT_OWN_PROVIDER, Calculation, Market
from bonusgrid.plans.config import RUN_KEYS
from bonusgrid.sources.tables import Tables

CAPS = ["max_bonus_sum_percentage", "max_bonus_sum_abs", "max_bonus_nc_percentage", "max_bonus_nc_abs",
        "max_bonus_ib_abs"]
OFFER = ["feed", "provider", "tariffName", "consumption", "zip", "city"]


def bonus_explain(calc: Calculation) -> DataFrame:
    """Every result row with the competitor offer that it answers.

    ``source`` is ``best_rank`` if no reachable offer of the product, place and
    level had a better rank, else ``margin``.
    """
    campaigns = checked_broadcast(calc.good_runs.select(*RUN_KEYS, "bonuscampaign_id"))
    bands = calc.closed_winners.join(campaigns, RUN_KEYS).select(
        *RUN_KEYS, *BAND_COLUMNS, "bonuscampaign_id", "bonus_needed", "rank", F.col("consumption_from").alias("consumption"),
        F.when(F.col("rank") == F.col("best_rank"), "best_rank").otherwise("margin").alias("source"))
    offers = calc.offers.select(*RUN_KEYS, "consumption", "zip", "city", "rank", "provider", "tariffName", "priceSumNet",
                                "NCbonus", "Ibonus")
    return join_null_safe(bands, offers, [*RUN_KEYS, "consumption", "zip", "city", "rank"]).select(
        *BAND_COLUMNS, "bonuscampaign_id", "bonuscalculation1_id", "bonus_needed", "rank", "provider", "tariffName",
        "priceSumNet", "NCbonus", "Ibonus", "source")


def cap_scenarios(tables: Tables, market: Market, runs: DataFrame, factors: Sequence[float],
                  own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    """Bands, places and bonuses of every successful run if all bonus caps were
    multiplied by each of ``factors``. Nothing is stored or billed.

    Caps play no part until offers have met their tariffs, rules and costs, so that
    is done once. Then each factor makes a further calculation of every run, with
    caps of its own.
    """
    n = len(factors)
    choices = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(f)).alias("factor")) for i, f in enumerate(factors)])

    def scenarios(df: DataFrame) -> DataFrame:
        return df.withColumn("choice", F.explode(choices)).withColumns({
            "original": F.col("bonuscalculation1_id"),
            "bonuscalculation1_id": F.col("bonuscalculation1_id") * n + F.col("choice.i"),
            "factor": F.col("choice.factor"),
        }).drop("choice")

    calc = Calculation(tables, market, runs, own_provider)
    calc.own_price = scenarios(calc.own_price).withColumns({c: F.col(c) * F.col("factor") for c in CAPS}).drop(
        "factor", "original")
    found = calc.bands.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("bands"), F.count_distinct(F.struct("zip", "city")).alias("places"),
        F.avg(F.col("nc") + F.col("ib")).alias("mean_bonus"), F.max(F.col("nc") + F.col("ib")).alias("max_bonus"))
    return scenarios(calc.good_runs).join(found, RUN_KEYS, "left").select(
        "factor", F.col("original").alias("bonuscalculation1_id"), F.coalesce("bands", F.lit(0)).alias("bands"),
        F.coalesce("places", F.lit(0)).alias("places"), "mean_bonus", "max_bonus")


def market_reach(calc: Calculation) -> DataFrame:
    """Places and households at each market position, without and with the bonus.

    A product stands behind every competitor offer of the place and level that is
    cheaper. Products without a price have no position. A market list holds one
    offer per rank, so its prices fit an array that every product looks its
    position up in; products and offers are never compared pairwise.
    """
    place = ["zip", "city"]
    own = calc.own_price.where("own_price IS NOT NULL").groupBy(*RUN_KEYS, "pid", *place, "consumption").agg(
        F.min("own_price").alias("price"))
    # Bands of one product and place, which are as few as the market's consumption levels.
    bands = calc.bands.groupBy(*RUN_KEYS, "pid", *place).agg(F.collect_list(
        F.struct("consumption_from", "consumption_until", (F.col("nc") + F.col("ib")).alias("bonus"))).alias("bands"))
    fitting = F.filter("bands", lambda b: (b.consumption_from <= F.col("consumption"))
                       & (F.col("consumption") <= b.consumption_until))
    own = join_null_safe(own, bands, [*RUN_KEYS, "pid", *place], "left").withColumn(
        "bonus", F.coalesce(F.get(fitting, F.lit(0)).bonus, F.lit(0.0)))

    snapshot = ["feed", "snapshot_date"]
    used = checked_broadcast(calc.runs_with_snapshot.select(*RUN_KEYS, *snapshot))
    rows = calc.market.snapshots.join(checked_broadcast(used.select(*snapshot).distinct()), snapshot, "left_semi")
    prices = rows.where(~F.col("provider").eqNullSafe(F.lit(calc.own_provider))).groupBy(
        *snapshot, *place, "consumption").agg(F.collect_list("priceSumNet").alias("prices"))
    households = rows.groupBy(*snapshot, *place).agg(F.max("households").alias("households"))
    placed = join_null_safe(own.join(used, RUN_KEYS), prices, [*snapshot, *place, "consumption"])
    placed = join_null_safe(placed, households, [*snapshot, *place])

    def position(price):
        return (F.size(F.filter("prices", lambda p: p < price)) + 1).cast("bigint")

    sides = F.explode(F.array(
        F.struct(F.lit(True).alias("before"), position(F.col("price")).alias("position")),
        F.struct(F.lit(False).alias("before"), position(F.col("price") - F.col("bonus")).alias("position"))))
    stood = placed.select(*RUN_KEYS, "pid", "consumption", "households", sides.alias("side")).select("*", "side.*")
    before = F.col("before")
    return stood.groupBy(*RUN_KEYS, "pid", "consumption", "position").agg(
        F.count_if(before).alias("places_before"), F.count_if(~before).alias("places_after"),
        F.coalesce(F.sum(F.when(before, F.col("households"))), F.lit(0)).alias("households_before"),
        F.coalesce(F.sum(F.when(~before, F.col("households"))), F.lit(0)).alias("households_after"),
    ).drop("as_of")


def offer_history(market: Market) -> DataFrame:
    """Periods in which each offer kept its price in successive snapshots of its feed.

    An offer's price in a snapshot is its lowest one. Days without a snapshot don't
    end a period; a snapshot without the offer does. Windows hold one offer's
    snapshots, at most one a day.
    """
    order = Window.partitionBy("feed").orderBy("snapshot_date")
    numbered = market.available.distinct().withColumn("number", F.row_number().over(order))
    # One exchange and one sort for all that follows.
    daily = market.snapshots.select(*OFFER, "snapshot_date", "priceSumNet").repartition(*OFFER).groupBy(
        *OFFER, "snapshot_date").agg(F.min("priceSumNet").alias("price")).join(
        checked_broadcast(numbered), ["feed", "snapshot_date"])
    days = Window.partitionBy(*OFFER).orderBy("snapshot_date")
    before = F.lag("price").over(days)
    goes_on = (F.lag("number").over(days) == F.col("number") - 1) & before.eqNullSafe(F.col("price"))
    started = daily.withColumns({"starts": F.when(goes_on, 0).otherwise(1), "before": before})
    # Only a period's first snapshot follows one of the period before.
    return started.withColumn("period", F.sum("starts").over(days)).groupBy(*OFFER, "period").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_until"),
        F.count("*").alias("snapshots"), F.first("price").alias("price"),
        F.max(F.when(F.col("starts") == 1, F.col("before"))).alias("previous_price")).drop("period")


def export_release_check(latest: DataFrame, tables: Tables, as_of) -> DataFrame:
    """Problems of the newest results, one row per distinct result row and problem.

    ``no_tariff``: no tariff has its pid; ``expired_tariff``: none of them is valid;
    ``unserved_place``: no valid one is sold in the place; ``no_bonus``: a bonus is
    missing; ``conflict``: another row of the campaign, product and place has other
    bonuses for a common consumption.
    """
    columns = latest.columns
    results = latest.groupBy(*columns).agg(F.count("*").alias("copies"))
    valid = C.valid_on(F.lit(as_of), "available_bonus_from", "available_bonus_until")
    by_pid = tables.tariffs.groupBy("pid").agg(F.coalesce(F.bool_or(valid), F.lit(False)).alias("valid"))

    wanted = results.select("pid", "zip", "city").distinct().join(
        checked_broadcast(tables.tariffs.where(valid).select("pid", F.col("type").alias("commodity"), "area_collection")), "pid")
    dates = tables.tariffs.select(F.lit(as_of).cast("date").alias("as_of"), F.col("type").alias("commodity")).distinct()
    areas = C.area_lookup_by_commodity(tables, dates).select("commodity", "area_collection", "zip", "city")
    served = join_null_safe(wanted, areas, ["commodity", "area_collection", "zip", "city"], "left_semi").select(
        "pid", "zip", "city").distinct().withColumn("served", F.lit(True))

    checked = join_null_safe(results.join(checked_broadcast(by_pid), "pid", "left"), served, ["pid", "zip", "city"], "left")
    checked = join_null_safe(checked, _conflicts(results.select(*columns)), columns, "left")
    problems = F.array_compact(F.array(
        F.when(F.col("valid").isNull(), "no_tariff"),
        F.when(~F.col("valid"), "expired_tariff"),
        F.when(F.col("valid") & F.col("served").isNull(), "unserved_place"),
        F.when(F.col("nc").isNull() | F.col("ib").isNull(), "no_bonus"),
        F.when(F.col("conflict"), "conflict")))
    return checked.select(*columns, F.explode(problems).alias("problem"), "copies")


def _conflicts(results: DataFrame) -> DataFrame:
    """Distinct rows that share a consumption with a row of other bonuses.

    Bands are swept by their starts and ends instead of being compared pairwise: a
    band conflicts if one with other bonuses is open when it starts, or starts
    before it ends.
    """
    columns = results.columns
    group = ["bonuscampaign_id", "pid", "zip", "city"]
    edges = results.where("consumption_from <= consumption_until").withColumn("edge", F.explode(F.array(
        F.struct(F.col("consumption_from").alias("at"), F.lit(0).alias("ends")),
        F.struct(F.col("consumption_until").alias("at"), F.lit(1).alias("ends")))))

    def so_far(ends: int, keys: list[str]):
        window = Window.partitionBy(*keys).orderBy("edge").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.count_if(F.col("edge.ends") == ends).over(window)

    started = so_far(0, group) - so_far(0, [*group, "nc", "ib"])
    ended = so_far(1, group) - so_far(1, [*group, "nc", "ib"])
    counted = edges.withColumns({"started": started, "ended": ended})
    start = F.col("edge.ends") == 0
    met = counted.groupBy(*columns).agg(
        F.max(F.when(~start, F.col("started"))).alias("until_end"), F.max(F.when(start, F.col("ended"))).alias("before_start"))
    return met.where("until_end > before_start").select(*columns, F.lit(True).alias("conflict"))


# Reference SQL (DuckDB) of the release check on 2026-11-03.
EXPORT_RELEASE_CHECK_SQL = """
WITH h AS (
  SELECT pid, zip, city, consumption_from, consumption_until, CASE WHEN isnan(nc) THEN NULL ELSE nc END AS nc,
    CASE WHEN isnan(ib) THEN NULL ELSE ib END AS ib, bonuscampaign_id, bonuscalculation1_id, date_calculated
  FROM bonus_history
), r AS (
  SELECT h.*, count(*) AS copies FROM h
  WHERE date_calculated = (SELECT max(date_calculated) FROM h m WHERE m.bonuscampaign_id = h.bonuscampaign_id)
  GROUP BY ALL
), valid AS (
  SELECT * FROM tariffs WHERE DATE '2026-11-03' BETWEEN available_bonus_from AND available_bonus_until
), served AS (
  SELECT v.pid, p.zip, p.city FROM valid v
  JOIN area_collections c ON c.area_collection = v.area_collection AND c.type = v.type
  JOIN area_places p ON p.area_collection = c.area_collection
  WHERE DATE '2026-11-03' BETWEEN c.available_bonus_from AND c.available_bonus_until
), p AS (
  SELECT r.*, unnest([
    CASE WHEN pid NOT IN (SELECT pid FROM tariffs) THEN 'no_tariff'
         WHEN pid NOT IN (SELECT pid FROM valid) THEN 'expired_tariff'
         WHEN NOT EXISTS (SELECT 1 FROM served s WHERE s.pid = r.pid AND s.zip IS NOT DISTINCT FROM r.zip
                          AND s.city IS NOT DISTINCT FROM r.city) THEN 'unserved_place' END,
    CASE WHEN nc IS NULL OR ib IS NULL THEN 'no_bonus' END,
    CASE WHEN EXISTS (
      SELECT 1 FROM r o WHERE o.bonuscampaign_id = r.bonuscampaign_id AND o.pid = r.pid
        AND o.zip IS NOT DISTINCT FROM r.zip AND o.city IS NOT DISTINCT FROM r.city
        AND greatest(o.consumption_from, r.consumption_from) <= least(o.consumption_until, r.consumption_until)
        AND (o.nc IS DISTINCT FROM r.nc OR o.ib IS DISTINCT FROM r.ib)) THEN 'conflict' END]) AS problem
  FROM r
)
SELECT pid, zip, city, consumption_from, consumption_until, nc, ib, bonuscampaign_id, bonuscalculation1_id,
  date_calculated, problem, copies
FROM p WHERE problem IS NOT NULL
"""
