"""Runnable commands: each takes a Spark session and the folder of input
tables (one Parquet file per table) and returns a DataFrame.

Parameters default to the standard daily run: calculation 5003 on business
date 2026-11-03, with the seller ``Eigenwerk Energie GmbH`` as own provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusgrid.plans import config as C
from bonusgrid.plans import export as X
from bonusgrid.plans import ingest as I
from bonusgrid.plans import market as M
from bonusgrid.plans import insights, places
from bonusgrid.plans import quality as Q
from bonusgrid.plans.calculate import DEFAULT_OWN_PROVIDER, Calculation
from bonusgrid.plans.config import RUN_KEYS
from bonusgrid.session import written_once
from bonusgrid.sources.tables import Tables, load_tables

DEFAULT_CALCULATION = 5003
DEFAULT_AS_OF = dt.date(2026, 11, 3)


class CalculationFailed(RuntimeError):
    """A calculation cannot run: no snapshot or no internal cost row."""


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def single_run(tables: Tables, calculation_id: int, as_of, own_provider: str, margin_rule: str = "coded",
               market: M.Market | None = None) -> Calculation:
    runs = C.runs_for(tables, [_date(as_of)], [calculation_id])
    market = market or M.derived_market(tables, M.run_scope(runs))
    return Calculation(tables, market, runs, own_provider, margin_rule)


def _drop_runs(df: DataFrame) -> DataFrame:
    return df.drop(*RUN_KEYS)


# Ingest ---------------------------------------------------------------------

def feed_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.feed_tags(load_tables(spark, tables_dir).feed_files)


def delivery_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.delivery_business_date(load_tables(spark, tables_dir).feed_files)


def member_header_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.header_binding(load_tables(spark, tables_dir))


def feed_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.feed_line_fields(load_tables(spark, tables_dir))


def export_date_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.export_date_normalize(load_tables(spark, tables_dir))


def market_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.market_key_duplicates(load_tables(spark, tables_dir))


def feed_delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.feed_delivery_status(load_tables(spark, tables_dir))


# Market monitoring ----------------------------------------------------------

def _offers(spark: SparkSession, tables_dir: str, store: str | None, *columns: str) -> DataFrame:
    """The offers of every snapshot: stored ones if ``store`` names the folder of a
    store, which reads no feed line, else ingested from the feed tables."""
    if store is None:
        return I.Ingest(load_tables(spark, tables_dir)).first_offers(*columns)
    return _stored_market(spark, store).snapshots.select(*I.SNAPSHOT_KEY, *I.MARKET_KEY, *columns)


def _stored_market(spark: SparkSession, store: str) -> M.Market:
    from bonusgrid.jobs import BonusStore

    return BonusStore(spark, store).market()


def competitor_best_offer(spark: SparkSession, tables_dir: str, own_provider: str = DEFAULT_OWN_PROVIDER,
                          store: str | None = None) -> DataFrame:
    return M.competitor_best_offer(_offers(spark, tables_dir, store, "provider", "tariffName", "priceSumNet"), own_provider)


def provider_positions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return M.provider_positions(_offers(spark, tables_dir, store, "provider"))


def market_price_quantiles(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return M.market_price_quantiles(_offers(spark, tables_dir, store, "priceSumNet"))


def distinct_places_approx(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return M.distinct_places_approx(_offers(spark, tables_dir, store, "provider"))


def market_price_changes(spark: SparkSession, tables_dir: str, feed: str = "Strom_Privat",
                         from_date=None, to_date=None, store: str | None = None) -> DataFrame:
    """Best-price moves of a feed between two snapshot dates (default: its
    first and last); without a store, only that feed's deliveries are ingested."""
    if store is not None:
        market = _stored_market(spark, store)
        offers, available = market.snapshots, market.available
    else:
        t = load_tables(spark, tables_dir)
        scope = M.delivered_dates(t).where(F.col("feed") == feed)
        if from_date is not None and to_date is not None:
            scope = scope.where(F.col("snapshot_date").isin(_date(from_date), _date(to_date)))
        offers = available = written_once(I.Ingest(t, scope).first_offers("priceSumNet"), "offers")
    if from_date is None or to_date is None:
        dates = M.snapshot_dates(available, feed).collect()[0]
        from_date = from_date or dates["first"]
        to_date = to_date or dates["last"]
    return M.market_price_changes(offers, feed, _date(from_date), _date(to_date))


def snapshot_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and levels that each day's delivery lost, with the rejected file that holds them."""
    return places.snapshot_losses(I.Ingest(load_tables(spark, tables_dir)))


def place_repairs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Market places that are served under another spelling."""
    return places.place_repairs(_offers(spark, tables_dir, store), load_tables(spark, tables_dir))


# Configuration lookups ------------------------------------------------------

def area_lookup(spark: SparkSession, tables_dir: str, commodity: str = "Strom", as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    dates = spark.createDataFrame([(_date(as_of), commodity)], "as_of date, commodity string")
    return C.area_lookup_by_commodity(t, dates).select("zip", "city", "area_collection", "area_type")


def rule_lookup(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return _drop_runs(C.rule_lookup(t, C.runs_for(t, [_date(as_of)], [bonuscalculation1_id])))


def tariff_lookup(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return _drop_runs(C.tariff_lookup(t, C.runs_for(t, [_date(as_of)], [bonuscalculation1_id])))


def provision_lookup(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return _drop_runs(C.provision_lookup(t, C.runs_for(t, [_date(as_of)], [bonuscalculation1_id])))


def internal_cost_pick(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    picked = C.internal_cost_pick(t, C.runs_for(t, [_date(as_of)], [bonuscalculation1_id]))
    if not picked.limit(1).collect():
        raise CalculationFailed("no_internal_cost")
    return _drop_runs(picked)


def snapshot_select(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """The snapshot that each feed's calculations read on a date. A store's commit log
    lists its snapshots; without one, the feed lines tell which deliveries give one."""
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)])
    available = I.Ingest(t, M.run_scope(runs)).available if store is None else _stored_market(spark, store).available
    return C.snapshot_choice(available, runs).select("feed", "snapshot_date")


# Calculation steps ----------------------------------------------------------

def _step(spark, tables_dir, calculation_id, as_of, own_provider, attr, margin_rule="coded"):
    calc = single_run(load_tables(spark, tables_dir), calculation_id, as_of, own_provider, margin_rule)
    return calc, getattr(calc, attr)


def competitor_offers(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                      as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    calc, df = _step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "offers")
    if calc.runs_with_snapshot.where(F.col("snapshot_date").isNotNull()).limit(1).count() == 0:
        raise CalculationFailed("no_snapshot")
    return df.select("consumption", "zip", "city", "rank", "provider", "priceSumNet")


def offers_in_areas(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                    as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "offers_in_areas")[1])


def rule_attach(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "rule_attach")[1]).drop(
        "rule_until")


def tariff_band_join(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                     as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "tariff_band_join")[1])


def provision_attach(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                     as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "provision_attach")[1])


def own_price(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
              as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    df = _step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "own_price")[1]
    return df.select("pid", "zip", "city", "consumption", "rank", "area_collection", "priceSumNet", "own_price")


def reachable_offers(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                     as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    df = _step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "reachable")[1]
    return df.select("pid", "zip", "city", "consumption", "rank", "area_collection", "priceSumNet", "own_price",
                     "total_cap", "nc_cap")


def margin_cap(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
               as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    df = _step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "margin_cap")[1]
    return df.select("pid", "zip", "city", "consumption", "rank", "area_collection", "priceSumNet", "own_price",
                     "total_cap", "nc_cap", "margin_cap")


def bonus_candidates(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                     as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "candidates")[1])


def best_rank_candidates(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                         as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "best_rank_candidates")[1])


def margin_candidates(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                      as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER,
                      margin_rule: str = "coded") -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "margin_candidates",
                            margin_rule)[1])


def winner_per_key(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                   as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "winners")[1]).drop("best_rank")


def bonus_bands(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    return _drop_runs(_step(spark, tables_dir, bonuscalculation1_id, as_of, own_provider, "bands")[1])


def bonus_to_match_best(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                        as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    calc = single_run(load_tables(spark, tables_dir), bonuscalculation1_id, as_of, own_provider)
    return Q.bonus_to_match_best(calc.own_price)


def own_price_position(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                       as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    calc = single_run(load_tables(spark, tables_dir), bonuscalculation1_id, as_of, own_provider)
    return Q.own_price_position(calc.own_price)


def uncovered_places(spark: SparkSession, tables_dir: str, bonuscalculation1_id: int = DEFAULT_CALCULATION,
                     as_of=DEFAULT_AS_OF, own_provider: str = DEFAULT_OWN_PROVIDER) -> DataFrame:
    calc = single_run(load_tables(spark, tables_dir), bonuscalculation1_id, as_of, own_provider)
    return Q.uncovered_places(calc)


def calculation_preflight(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    runs = C.runs_for(t, [_date(as_of)])
    return Q.calculation_preflight(Calculation(t, M.Market(None, I.Ingest(t, M.run_scope(runs)).available), runs))


def rule_band_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rule_band_gaps(load_tables(spark, tables_dir).market_rules)


def place_collection_fanout(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.place_collection_fanout(load_tables(spark, tables_dir), _date(as_of))


def pid_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.pid_fanout(load_tables(spark, tables_dir).tariffs)


# Results and export ---------------------------------------------------------

def latest_results(spark: SparkSession, tables_dir: str, bonuscampaign_id: int | None = None) -> DataFrame:
    return X.latest_results(load_tables(spark, tables_dir).bonus_history, bonuscampaign_id)


def latest_calculation_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.latest_calculation_date(load_tables(spark, tables_dir).bonus_history)


def latest_results_per_calculation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.latest_results_per_calculation(load_tables(spark, tables_dir).bonus_history)


def result_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.result_changes(load_tables(spark, tables_dir).bonus_history)


def recipients_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.recipients_per_department(load_tables(spark, tables_dir).recipients)


def export_all_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return X.export_rows(t.bonus_history, t.tariffs, t.campaigns)


def export_release_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bonuses in the newest results that contradict each other or that tariffs and places no longer support."""
    t = load_tables(spark, tables_dir)
    return insights.export_release_check(X.latest_results(t.bonus_history), t, _date(as_of))


def unencodable_export_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return X.unencodable_export_values(X.export_rows(t.bonus_history, t.tariffs, t.campaigns))
