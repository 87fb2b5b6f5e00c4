import datetime as dt

from pyspark.sql import functions as F

from bonusgrid import schemas
from bonusgrid.jobs import BonusStore
from bonusgrid.session import fresh_subdir
from bonusgrid.sources.store import replace_slices

D = dt.date(2026, 11, 3)


def rows(spark, n, calc=5003, date=D, nc=1.0):
    return spark.createDataFrame(
        [(f"P{i}", "01067", "Dresden", 1000 * i, 1000 * i + 999, nc, 2.0, 700, calc, date) for i in range(n)],
        schemas.BONUS_RESULTS)


def test_rerun_replaces_slice_and_empty_run_clears_it(spark):
    store = BonusStore(spark, fresh_subdir(spark, "test-store"))
    slice_df = spark.createDataFrame([(D, 5003)], "date_calculated date, bonuscalculation1_id bigint")
    other = spark.createDataFrame([(D, 5010)], "date_calculated date, bonuscalculation1_id bigint")
    store.results.write(rows(spark, 3), slice_df)
    store.results.write(rows(spark, 2, calc=5010), other)
    store.results.write(rows(spark, 2, nc=9.0), slice_df)
    current = store.result_history()
    assert current.where("bonuscalculation1_id = 5003").count() == 2
    assert {r.nc for r in current.where("bonuscalculation1_id = 5003").collect()} == {9.0}
    assert current.where("bonuscalculation1_id = 5010").count() == 2
    store.results.write(rows(spark, 0), slice_df)
    assert store.result_history().where("bonuscalculation1_id = 5003").count() == 0


def test_uncommitted_data_is_invisible(spark):
    store = BonusStore(spark, fresh_subdir(spark, "test-store"))
    slice_df = spark.createDataFrame([(D, 5003)], "date_calculated date, bonuscalculation1_id bigint")
    store.results.write(rows(spark, 3), slice_df)
    # A stopped run: data written below the table but never committed.
    rows(spark, 5, nc=7.0).withColumn("run", F.lit(1).cast("bigint")).write.mode("append").partitionBy(
        "date_calculated", "bonuscalculation1_id", "run").parquet(store.results.path)
    current = store.result_history()
    assert current.count() == 3 and {r.nc for r in current.collect()} == {1.0}


def test_replace_slices_keeps_other_rows_and_repeats(spark):
    history = rows(spark, 2).unionByName(rows(spark, 2)).unionByName(rows(spark, 1, calc=5010))
    new = rows(spark, 1, nc=5.0)
    slices = spark.createDataFrame([(D, 5003)], "date_calculated date, bonuscalculation1_id bigint")
    out = replace_slices(history, new, slices, ["date_calculated", "bonuscalculation1_id"])
    assert out.columns == history.columns
    assert out.where("bonuscalculation1_id = 5010").count() == 1
    assert [r.nc for r in out.where("bonuscalculation1_id = 5003").collect()] == [5.0]
    again = replace_slices(out, new, slices, ["date_calculated", "bonuscalculation1_id"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_current_reads_only_the_slices_asked_for(spark):
    store = BonusStore(spark, fresh_subdir(spark, "test-store"))
    slices = spark.createDataFrame([(D, 5003), (D, 5010)], "date_calculated date, bonuscalculation1_id bigint")
    store.results.write(rows(spark, 3).unionByName(rows(spark, 2, calc=5010)), slices)
    some = store.results.current(within=slices.where("bonuscalculation1_id = 5010").select("bonuscalculation1_id"))
    assert [r.bonuscalculation1_id for r in some.collect()] == [5010, 5010]
    assert "dynamicpruning" in some._jdf.queryExecution().optimizedPlan().toString()
