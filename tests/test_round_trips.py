"""Exact round trips: archives and streams must give what the batch ingest gives."""

import zipfile
from pathlib import Path

from bonusgrid import commands, jobs
from bonusgrid.plans import ingest
from bonusgrid.plans.ingest import Ingest
from bonusgrid.sources.tables import load_tables
from tests.conftest import spark_rows


def test_archives_read_back_to_line_fields(spark, small):
    got = jobs.archive_scan(spark, small)
    expected = Ingest(load_tables(spark, small)).line_fields
    assert spark_rows(got) == spark_rows(expected)


def test_stream_ingest_equals_batch_ingest(spark, small):
    got = jobs.ingest_stream(spark, small)
    expected = Ingest(load_tables(spark, small)).snapshots
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_incremental_ingest_equals_batch_ingest(spark, small):
    stored = jobs.ingest_incremental(spark, small)
    counts = Ingest(load_tables(spark, small)).snapshot_rows()
    assert spark_rows(stored) == spark_rows(counts.select(*stored.columns))


def test_late_members_and_lines_are_ingested(spark, small):
    tables, store = load_tables(spark, small), jobs.new_store(spark)
    some_files = tables.feed_files.where("file_id % 3 != 0")
    some_lines = tables.feed_lines.where("line_no % 2 = 0")
    assert jobs.run_ingest(tables.with_table("feed_files", some_files).with_table("feed_lines", some_lines), store)
    assert jobs.run_ingest(tables.with_table("feed_lines", some_lines), store)
    assert jobs.run_ingest(tables, store)
    assert jobs.run_ingest(tables, store) == 0
    batch = Ingest(tables)
    assert spark_rows(store.market().snapshots) == spark_rows(batch.snapshots)
    rejects = spark_rows(batch.rejects)
    assert rejects and spark_rows(store.rejects()) == rejects


def test_calculation_is_stored_and_equals_the_plan(spark, small):
    got = jobs.calculate_bonuses(spark, small)
    plan = commands.single_run(load_tables(spark, small), commands.DEFAULT_CALCULATION, commands.DEFAULT_AS_OF,
                               commands.DEFAULT_OWN_PROVIDER)
    assert got.count() and spark_rows(got) == spark_rows(plan.results.select(*got.columns))


def test_export_lines_are_those_of_the_files(spark, small):
    tables, store = load_tables(spark, small), jobs.new_store(spark)
    export = jobs.run_export(store, tables.bonus_history, tables)
    folder = store.exports_path.removeprefix("file:")
    written = [
        (int(path.parent.name.removeprefix("KampagnenID_")), path.name, line)
        for path in Path(folder).rglob("*.csv") for line in path.read_bytes().decode("cp1252").split("\n")[:-1]]
    assert written and sorted(written) == sorted(
        tuple(r) for r in export.lines.select("bonuscampaign_id", "file_name", "text").collect())
