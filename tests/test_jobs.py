"""Storage jobs on made-up tables: failures, billing and reruns."""

import datetime as dt

from pyspark.sql import functions as F

from bonusgrid import schemas
from bonusgrid.commands import DEFAULT_AS_OF
from bonusgrid.jobs import BonusStore, run_calculations, run_ingest
from bonusgrid.plans import config as C
from bonusgrid.session import fresh_subdir
from bonusgrid.sources.tables import load_tables
from tests.test_calculation import AS_OF, example_tables


def with_extra_calculations(spark, t):
    # Made-up calculations: one without a valid internal cost model, one on a feed never delivered.
    extra = spark.createDataFrame(
        [(2, 9, "Strom_Privat.zip", False, "Prod", "NONE", "KMP", "S"),
         (3, 9, "Gas_Privat.zip", False, "Prod", "KMI", "KMP", "T"),
         (4, 9, "Strom_Privat.zip", False, "Unknown", "KMI", "KMP", "U")], schemas.CALCULATIONS)
    return t.with_table("calculations", t.calculations.unionByName(extra))


def test_failures_billing_and_rerun(spark):
    t = with_extra_calculations(spark, example_tables(spark))
    store = BonusStore(spark, fresh_subdir(spark, "test-jobs"))
    run_ingest(t, store)
    runs = C.runs_for(t, [AS_OF])
    run_calculations(t, store, runs, own_provider="OWN", inserted=dt.datetime(2026, 11, 3, 7, 0))
    failures = {r.bonuscalculation1_id: r.reason for r in store.failures().collect()}
    assert failures == {2: "no_internal_cost", 3: "no_snapshot"}
    billing = {r.billing_name: r.amount for r in store.billing().collect()}
    assert billing == {"bonuscalculation 1": 3, "bonuscalculation 4": 0}
    results = store.result_history()
    assert results.where("bonuscalculation1_id = 1").count() == 3
    assert results.select(F.collect_set("date_calculated")).first()[0] == [AS_OF]
    # A rerun the same day replaces the slice and bills again.
    run_calculations(t, store, runs, own_provider="OWN")
    assert store.result_history().where("bonuscalculation1_id = 1").count() == 3
    assert store.billing().where(F.col("billing_name") == "bonuscalculation 1").count() == 2


def test_results_start_from_configuration_looked_up_once(spark, small):
    """Configuration that every step looked up anew filled the driver with copies."""
    tables, store = load_tables(spark, small), BonusStore(spark, fresh_subdir(spark, "store"))
    run_ingest(tables, store)
    read = " ".join(run_calculations(tables, store, C.runs_for(tables, [DEFAULT_AS_OF])).results.inputFiles())
    assert "/tariffs.parquet" in read
    for looked_up in ("calculations", "market_rules", "cost_internal", "cost_provision"):
        assert f"/{looked_up}.parquet" not in read, looked_up
