"""Recalculation after a snapshot lands."""

import datetime as dt

from bonusgrid.jobs import new_store
from bonusgrid.sources.tables import load_tables
from bonusgrid.streaming.calculate_stream import process_batch


def test_results_of_an_emptied_snapshot_go(spark, small):
    tables, store = load_tables(spark, small), new_store(spark)
    day = dt.date(2026, 11, 3)
    ids = [r[0] for r in tables.calculations.select("bonuscalculation1_id").distinct().collect()]
    feed = tables.feed_files.selectExpr("replace(archive, '.zip', '') AS feed").first().feed
    slices = spark.createDataFrame([(day, i) for i in ids], "date_calculated date, bonuscalculation1_id long")
    rows = slices.selectExpr(*[
        f.name if f.name in slices.columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
        for f in store.results.schema.fields])
    store.results.write(rows, slices)
    of_feed = {r[0] for r in tables.calculations.where(f"replace(marketdata_ending, '.zip', '') = '{feed}'").select(
        "bonuscalculation1_id").collect()}
    assert of_feed and store.result_history().count() == len(ids)
    # The snapshot is committed without rows: nothing is available for its feed and date.
    process_batch(tables, store, spark.createDataFrame([(feed, day)], "feed string, snapshot_date date"), 0)
    assert {r.bonuscalculation1_id for r in store.result_history().collect()} == set(ids) - of_feed
