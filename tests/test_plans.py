"""Plan checks: the calculation stays JVM-side and never pairs rows blindly."""

import datetime as dt
import re

from bonusgrid import commands, schemas
from bonusgrid.jobs import new_store, run_ingest
from bonusgrid.operators.joins import BROADCAST_LIMIT_BYTES, estimated_size
from bonusgrid.plans import calculate
from bonusgrid.plans import config as C
from bonusgrid.plans.calculate import Calculation, Market
from bonusgrid.plans.ingest import Ingest
from bonusgrid.plans.market import derived_market, run_scope
from bonusgrid.sources.tables import load_tables
from tests.conftest import spark_rows


def test_calculation_plan_has_no_pairwise_join_or_python(spark, small):
    t = load_tables(spark, small)
    runs = C.runs_for(t, [commands.DEFAULT_AS_OF])
    calc = Calculation(t, derived_market(t, run_scope(runs)), runs)
    plan = calc.results._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython"):
        assert operator not in plan, operator


def test_configuration_lookup_reads_no_feed_lines(spark, small):
    plan = commands.rule_lookup(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "feed_lines" not in plan


def test_market_is_not_shuffled_to_meet_its_runs(spark, small):
    """The few runs are sent to the market; a shuffle on its feed and date would put a
    whole snapshot into one task."""
    t, store = load_tables(spark, small), new_store(spark)
    runs = C.runs_for(t, [commands.DEFAULT_AS_OF])
    run_ingest(t, store, scope=run_scope(runs))
    calc = Calculation(t, store.market(), runs)
    plan = calc.offers._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_configuration_of_many_dates_is_not_taken_for_small(spark, small):
    t = load_tables(spark, small)
    one, many = (C.area_lookup(t, C.runs_for(t, [commands.DEFAULT_AS_OF] * days)) for days in (1, 36_500))
    assert estimated_size(one) <= BROADCAST_LIMIT_BYTES < estimated_size(many)


def test_offers_meet_places_once_for_all_calculations(spark, small):
    t = load_tables(spark, small)
    same = [r.bonuscalculation1_id for r in t.calculations.where("marketdata_ending = 'Strom_Privat.zip'").collect()]
    market = derived_market(t, run_scope(C.runs_for(t, [commands.DEFAULT_AS_OF])))
    one, all_of_feed = (
        Calculation(t, market, C.runs_for(t, [commands.DEFAULT_AS_OF], ids)).served_offers.select("area_collection", "zip", "rank", "consumption")
        for ids in (same[:1], same))
    # More calculations can only add collections, never repeat an offer of one.
    collections = [r[0] for r in one.select("area_collection").distinct().collect()]
    assert len(same) > 1 and one.count() == all_of_feed.where(all_of_feed.area_collection.isin(collections)).count() > 0


def test_places_sent_to_offers_are_not_repeated_for_each_date(spark, small, monkeypatch):
    t, sent = load_tables(spark, small), []
    monkeypatch.setattr(calculate, "checked_broadcast", lambda df, **_: sent.append(df) or df)
    first = dt.date(2026, 11, 3)

    def places(days: int) -> list[int]:
        sent.clear()
        dates = [first + dt.timedelta(days=i) for i in range(days)]
        runs = C.runs_for(t, dates)
        available = runs.selectExpr("feed", "as_of AS snapshot_date").distinct()
        assert Calculation(t, Market(spark.createDataFrame([], schemas.SNAPSHOT), available), runs).served_offers.columns
        return [df.count() for df in sent if "zip" in df.columns]

    assert places(1) == places(5) != []


def test_snapshots_read_staged_lines_and_move_only_keys(spark, small):
    ingest = Ingest(load_tables(spark, small))
    for part in (ingest.snapshots, ingest.rejects, ingest.available):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "staged-lines" in plan and "feed_lines" not in plan
    assert "SortMergeJoin" not in ingest.deduplicated._jdf.queryExecution().executedPlan().toString()
    assert not re.search("SortAggregate.*consumption", ingest.snapshots._jdf.queryExecution().executedPlan().toString())


def test_written_lookups_keep_results_and_are_not_derived_again(spark, small):
    t = load_tables(spark, small)
    runs = C.runs_for(t, [commands.DEFAULT_AS_OF])
    market = derived_market(t, run_scope(runs))
    derived, written = Calculation(t, market, runs), Calculation(t, market, runs)
    written.write_lookups()
    read = " ".join(written.good_runs.inputFiles() + written.rules.inputFiles())
    assert read and "calculations.parquet" not in read and "cost_internal.parquet" not in read
    assert spark_rows(written.results) == spark_rows(derived.results) != []
