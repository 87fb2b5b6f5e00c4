"""Bonus calculation: the bonus each own product needs per place and band.

For every run (calculation x business date) the plan takes the competitor
offers of the run's snapshot, pairs them with the places, rules, tariffs and
costs of the calculation, prices the new-customer bonus (``nc``) and instant
bonus (``ib``) needed to match each competitor within the caps, keeps the
cheapest candidate per product, place and consumption level, and closes the
levels into contiguous bands.

Plan shape, per run and for all runs at once:

* The market side is read once, restricted to the snapshots the runs use. Each
  offer meets the places served once, whatever the number of calculations; it
  is only repeated per calculation by the tariffs that it can be paired with.
* Places, rules, tariffs and cost models are configuration: broadcast after
  a size check; the rule and commission attachments are forward as-of
  joins that stay equi-joins (``operators.asof_forward``).
* Steps 10-23 are column expressions and filters in one codegen stage.
* Candidates are repartitioned once by (run, pid, zip, city). Every later
  window (best rank, cheapest candidate, band closing) partitions by a
  superset of those keys, so no further exchange is needed. A group holds
  one product's market lists at one place: after deduplication ranks are
  unique per place and level, so its size is bounded by the list length
  times the number of levels, not by the data volume.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.functions.rounding import round_down, round_up, row_max, row_min
from bonusgrid.operators.bands import close_bands
from bonusgrid.operators.joins import BROADCAST_LIMIT_BYTES, DATES, asof_forward, checked_broadcast, join_null_safe
from bonusgrid.plans import config as C
from bonusgrid.plans.config import RUN_KEYS
from bonusgrid.session import written_once
from bonusgrid.sources.tables import Tables

DEFAULT_OWN_PROVIDER = "Eigenwerk Energie GmbH"

KEY = ["pid", "zip", "city", "consumption_from"]

RULE_ATTACH_COLUMNS = [
    "abssteps", "max_bonus_sum_percentage", "max_bonus_sum_abs", "max_bonus_nc_abs", "max_bonus_nc_percentage",
    "min_bonus_ib_abs", "max_bonus_ib_abs", "lowest_rank", "highest_rank", "maxamortisation",
]
OFFER_COLUMNS = ["consumption", "zip", "city", "rank", "priceSumNet", "area_collection", "area_type"]
TARIFF_ATTACH_COLUMNS = ["pid", "basicrate", "basicrate_margin", "kwhrate", "kwhrate_margin", "tariff_until"]
COST_COLUMNS = ["costmodelinternal_oneoff", "costmodelinternal_pa", "costmodelprovision_oneoff", "costmodelprovision_pa"]
CANDIDATE_COLUMNS = [
    "pid", "zip", "city", "rank", "consumption_from", "consumption_until", "own_price", "priceSumNet",
    "total_cap", "max_bonus_ib_abs", "min_bonus_ib_abs", "lowest_rank", "margin_cap", "abssteps", "nc_cap",
    "bonus_needed", "nc", "ib",
]
BAND_COLUMNS = ["pid", "zip", "city", "consumption_from", "consumption_until", "nc", "ib"]
RESULT_COLUMNS = BAND_COLUMNS + ["bonuscampaign_id", "bonuscalculation1_id", "date_calculated"]


@dataclass
class Market:
    """Market snapshots a calculation reads.

    ``snapshots`` has (feed, snapshot_date) and the snapshot columns, or is None
    where a calculation's inputs are only looked up;
    ``available`` lists the (feed, snapshot_date) pairs that exist.
    """

    snapshots: DataFrame | None
    available: DataFrame


def _repeated_for(df: DataFrame, dates: int) -> DataFrame:
    """``df`` with the number of dates by which size checks multiply what is derived from it."""
    return df.withColumn("as_of", F.col("as_of").alias("as_of", metadata={DATES: max(dates, 1)}))


@dataclass
class Calculation:
    """The calculation plan for a set of runs; every step is a lazy DataFrame
    carrying the run keys (as_of, bonuscalculation1_id)."""

    tables: Tables
    market: Market
    runs: DataFrame
    own_provider: str = DEFAULT_OWN_PROVIDER
    margin_rule: str = "coded"

    def write_lookups(self) -> None:
        """Write the runs and the configuration that several steps look up; later steps
        read the written rows.

        Otherwise each use plans, computes and broadcasts its lookup anew, with all that
        the runs derive from, and the driver holds every copy.
        """
        runs = written_once(self.runs_with_snapshot, "runs")
        dates = runs.agg(F.count_distinct("as_of")).first()[0]
        self.runs_with_snapshot = _repeated_for(runs, dates)
        self.runs = self.runs_with_snapshot.drop("snapshot_date")
        for lookup in ("internal_cost", "rules", "provisions"):
            # Written rows are counted as they are, dates included.
            setattr(self, lookup, _repeated_for(written_once(getattr(self, lookup), lookup), 1))

    @cached_property
    def runs_with_snapshot(self) -> DataFrame:
        choice = C.snapshot_choice(self.market.available, self.runs)
        return self.runs.join(checked_broadcast(choice), ["feed", "as_of"], "left")

    @cached_property
    def internal_cost(self) -> DataFrame:
        return C.internal_cost_pick(self.tables, self.runs)

    @cached_property
    def failures(self) -> DataFrame:
        """Runs that cannot be calculated: no snapshot, else no internal cost row."""
        r = self.runs_with_snapshot.join(
            checked_broadcast(self.internal_cost.select(*RUN_KEYS, F.lit(True).alias("__cost"))), RUN_KEYS, "left"
        )
        reason = (
            F.when(F.col("snapshot_date").isNull(), F.lit("no_snapshot"))
            .when(F.col("__cost").isNull(), F.lit("no_internal_cost"))
        )
        return r.select("bonuscalculation1_id", "as_of", reason.alias("reason")).where(F.col("reason").isNotNull())

    @cached_property
    def good_runs(self) -> DataFrame:
        """Runs with a snapshot and an internal cost row."""
        return self.runs_with_snapshot.where(F.col("snapshot_date").isNotNull()).join(
            checked_broadcast(self.internal_cost.select(*RUN_KEYS)), RUN_KEYS, "left_semi"
        )

    # Steps 1-2 -----------------------------------------------------------
    @cached_property
    def offers(self) -> DataFrame:
        """The chosen snapshot's competitor offers per run (own offers removed).

        Snapshots are unique on (consumption, zip, city, rank) by construction,
        so keeping the first row per market key (step 1) is already done upstream.
        """
        snap = self.market.snapshots.select(
            "feed", "snapshot_date", "consumption", "zip", "city", "rank", "provider", "priceSumNet", "tariffName",
            "NCbonus", "Ibonus",
        )
        runs = checked_broadcast(self.runs_with_snapshot.where(F.col("snapshot_date").isNotNull()).select(
            *RUN_KEYS, "feed", "snapshot_date"
        ))
        return snap.join(runs, ["feed", "snapshot_date"]).where(
            ~F.col("provider").eqNullSafe(F.lit(self.own_provider))
        ).drop("feed", "snapshot_date")

    # Step 3 --------------------------------------------------------------
    @cached_property
    def areas(self) -> DataFrame:
        return C.area_lookup(self.tables, self.runs)

    @cached_property
    def offers_in_areas(self) -> DataFrame:
        joined = join_null_safe(self.offers, checked_broadcast(self.areas), RUN_KEYS + ["zip", "city"])
        return joined.select(*RUN_KEYS, *OFFER_COLUMNS)

    # Step 4 --------------------------------------------------------------
    @cached_property
    def rules(self) -> DataFrame:
        return C.rule_lookup(self.tables, self.runs)

    @cached_property
    def rule_attach(self) -> DataFrame:
        return self._with_rules(self.offers_in_areas, OFFER_COLUMNS)

    def _with_rules(self, offers: DataFrame, columns: list[str]) -> DataFrame:
        """``offers`` of runs with the rule of their consumption, and area type where rules have one."""
        typed = checked_broadcast(C.typed_rules(self.rules))
        offers = offers.join(typed, RUN_KEYS, "left").withColumn(
            "__by", F.when(F.col("typed"), F.col("area_type"))
        ).drop("typed")
        rules = self.rules.join(typed, RUN_KEYS, "left").withColumn(
            "__by", F.when(F.col("typed"), F.col("area_type"))
        ).drop("typed")
        order = [c for c in C.RULE_COLUMNS if c != "consumption_until"]
        attached = asof_forward(
            offers, rules, left_on="consumption", right_on="consumption_until",
            by=[(k, k) for k in RUN_KEYS] + [("__by", "__by")], right_order=order,
            keep=RULE_ATTACH_COLUMNS + ["consumption_until"],
        )
        # rule_until marks offers that found a rule at all.
        return attached.select(*RUN_KEYS, *columns, *RULE_ATTACH_COLUMNS, F.col("consumption_until").alias("rule_until"))

    # Step 7 --------------------------------------------------------------
    @cached_property
    def tariffs(self) -> DataFrame:
        return C.tariff_lookup(self.tables, self.runs)

    @cached_property
    def served_offers(self) -> DataFrame:
        """Competitor offers of every snapshot and date read, once per collection that
        serves their place, whatever the number of calculations.

        ``reader`` tells the dates and feeds apart. Only collections that some
        calculation's product has a tariff for are looked up. Places carry the period of
        their collection instead of being repeated for each date.
        """
        reads = self._readers.select("as_of", "feed", "snapshot_date", "commodity", "reader").distinct()
        snapshot = self.market.snapshots.select("feed", "snapshot_date", "consumption", "zip", "city", "rank", "provider",
                                                "priceSumNet")
        offers = snapshot.join(checked_broadcast(reads), ["feed", "snapshot_date"]).where(
            ~F.col("provider").eqNullSafe(F.lit(self.own_provider)))
        places = C.collection_places(self.tables).join(
            checked_broadcast(C.offered_collections(self.tables, self.runs)), ["commodity", "area_collection"], "left_semi")
        return join_null_safe(offers, checked_broadcast(places), ["commodity", "zip", "city"]).where(
            C.valid_on(F.col("as_of"), "available_bonus_from", "available_bonus_until")).select("reader", *OFFER_COLUMNS)

    @cached_property
    def _readers(self) -> DataFrame:
        """Runs with a snapshot; runs that read the same offers have the same ``reader``."""
        return self.runs_with_snapshot.where(F.col("snapshot_date").isNotNull()).withColumn(
            "reader", F.concat_ws("/", "as_of", "feed"))

    @cached_property
    def _reader_tariffs(self) -> DataFrame:
        return self.tariffs.join(checked_broadcast(self._readers.select(*RUN_KEYS, "reader")), RUN_KEYS)

    @cached_property
    def tariff_band_join(self) -> DataFrame:
        # A product's calculations repeat its tariffs, which the size check doesn't count.
        t = checked_broadcast(self._reader_tariffs.withColumnsRenamed({
            "consumption_from": "__t_from", "consumption_until": "tariff_until",
            "reader": "__t_reader", "area_collection": "__t_coll",
        }), BROADCAST_LIMIT_BYTES // 8)
        o = self.served_offers
        cond = (
            (o["reader"] == t["__t_reader"]) & (o["area_collection"] == t["__t_coll"])
            & (t["__t_from"] <= o["consumption"]) & (o["consumption"] <= t["tariff_until"])
        )
        paired = o.join(t, cond).select(*RUN_KEYS, *OFFER_COLUMNS, *TARIFF_ATTACH_COLUMNS)
        return self._with_rules(paired, OFFER_COLUMNS + TARIFF_ATTACH_COLUMNS).select(
            *RUN_KEYS, *OFFER_COLUMNS, *RULE_ATTACH_COLUMNS, *TARIFF_ATTACH_COLUMNS)

    # Steps 8-9 -----------------------------------------------------------
    @cached_property
    def provisions(self) -> DataFrame:
        return C.provision_lookup(self.tables, self.runs)

    @cached_property
    def provision_attach(self) -> DataFrame:
        with_cost = self.tariff_band_join.join(checked_broadcast(self.internal_cost), RUN_KEYS)
        attached = asof_forward(
            with_cost, self.provisions, left_on="consumption", right_on="consumption_until",
            by=[(k, k) for k in RUN_KEYS], right_order=["costmodelprovision_oneoff", "costmodelprovision_pa"],
            keep=["costmodelprovision_oneoff", "costmodelprovision_pa"],
        )
        return attached.select(*RUN_KEYS, *OFFER_COLUMNS, *RULE_ATTACH_COLUMNS, *TARIFF_ATTACH_COLUMNS, *COST_COLUMNS)

    # Step 10 -------------------------------------------------------------
    @cached_property
    def own_price(self) -> DataFrame:
        return self.provision_attach.withColumn(
            "own_price", F.col("basicrate") + F.col("consumption") * F.col("kwhrate")
        )

    # Steps 11-14 ---------------------------------------------------------
    @cached_property
    def reachable(self) -> DataFrame:
        step = F.col("abssteps")
        total = round_down(row_min(F.col("own_price") * F.col("max_bonus_sum_percentage"), F.col("max_bonus_sum_abs")), step)
        nc_cap = row_min(round_down(F.col("own_price") * F.col("max_bonus_nc_percentage"), step), F.col("max_bonus_nc_abs"))
        df = self.own_price.withColumn("total_cap", total).withColumn("nc_cap", nc_cap)
        df = df.withColumn("total_cap", row_min(F.col("nc_cap") + F.col("max_bonus_ib_abs"), F.col("total_cap")))
        return df.where(
            ((F.col("own_price") - F.col("total_cap")) <= F.col("priceSumNet"))
            & (F.col("rank") >= F.col("highest_rank"))
        )

    # Step 15 -------------------------------------------------------------
    @cached_property
    def margin_cap(self) -> DataFrame:
        inner = (
            F.col("maxamortisation") * (
                F.col("basicrate_margin") + F.col("consumption") * F.col("kwhrate_margin")
                - F.col("costmodelinternal_pa") - F.col("costmodelprovision_pa")
            )
            - F.col("costmodelinternal_oneoff") - F.col("costmodelprovision_oneoff")
        )
        return self.reachable.withColumn("margin_cap", round_down(row_max(inner, F.lit(0.0)), F.col("abssteps")))

    # Steps 16-23 ---------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        step = F.col("abssteps")
        df = self.margin_cap.withColumnsRenamed({"consumption": "consumption_from"}).withColumn(
            "consumption_until", F.col("tariff_until")
        )
        df = df.withColumn("bonus_needed", round_up(row_max(F.col("own_price") - F.col("priceSumNet"), F.lit(0.0)), step))
        ib0 = round_up(F.col("min_bonus_ib_abs"), step)
        df = df.withColumn("nc", row_min(row_max(round_up(F.col("bonus_needed") - ib0, step), F.lit(0.0)), F.col("nc_cap")))
        df = df.withColumn("ib", round_up(F.col("bonus_needed") - F.col("nc"), step))
        df = df.where((F.col("nc") + F.col("ib")) >= F.col("bonus_needed"))
        # One exchange for all later windows (see the module docstring).
        return df.select(*RUN_KEYS, *CANDIDATE_COLUMNS).repartition(*RUN_KEYS, "pid", "zip", "city")

    # Steps 24-26 ---------------------------------------------------------
    def _best_rank_flag(self, df: DataFrame) -> DataFrame:
        w = Window.partitionBy(*RUN_KEYS, *KEY)
        return df.withColumn("best_rank", F.min("rank").over(w))

    @cached_property
    def best_rank_candidates(self) -> DataFrame:
        df = self._best_rank_flag(self.candidates)
        return df.where(F.col("rank") == F.col("best_rank")).drop("best_rank")

    def _margin_test(self):
        if self.margin_rule == "commented":
            return F.col("bonus_needed") <= F.col("margin_cap")
        return F.col("bonus_needed") >= F.col("margin_cap")

    @cached_property
    def margin_candidates(self) -> DataFrame:
        return self.candidates.where((F.col("rank") <= F.col("lowest_rank")) & self._margin_test())

    @cached_property
    def winners(self) -> DataFrame:
        """Distinct union of best-rank and margin candidates; per KEY the lowest
        bonus_needed, then the lowest rank, ties kept; nc trimmed to the need.
        ``best_rank`` is the best rank among all candidates of the KEY."""
        df = self._best_rank_flag(self.candidates)
        keep = (F.col("rank") == F.col("best_rank")) | ((F.col("rank") <= F.col("lowest_rank")) & self._margin_test())
        union = df.where(keep).distinct()
        w = Window.partitionBy(*RUN_KEYS, *KEY)
        best = union.withColumn("__best", F.min(F.struct("bonus_needed", "rank")).over(w))
        won = best.where(
            (F.col("bonus_needed") == F.col("__best.bonus_needed")) & (F.col("rank") == F.col("__best.rank"))
        ).drop("__best")
        return won.withColumn("nc", row_min(F.col("nc_cap"), F.col("bonus_needed") - F.col("ib")))

    # Steps 28-29 ---------------------------------------------------------
    @cached_property
    def closed_winners(self) -> DataFrame:
        """The winners with the ends of their bands."""
        return close_bands(
            self.winners, RUN_KEYS + ["pid", "zip", "city"], "consumption_from", "consumption_until",
            tie_order=["consumption_until", "nc", "ib"],
        )

    @cached_property
    def bands(self) -> DataFrame:
        return self.closed_winners.select(*RUN_KEYS, *BAND_COLUMNS)

    @cached_property
    def results(self) -> DataFrame:
        """Stored result rows: bands with campaign, calculation and date."""
        camp = checked_broadcast(self.good_runs.select(*RUN_KEYS, "bonuscampaign_id"))
        return self.bands.join(camp, RUN_KEYS).select(
            *BAND_COLUMNS, "bonuscampaign_id", "bonuscalculation1_id", F.col("as_of").alias("date_calculated")
        )
