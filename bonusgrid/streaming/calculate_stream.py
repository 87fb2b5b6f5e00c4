"""Recalculate bonuses whenever a market snapshot lands or is replaced.

The snapshot commit log of the store is read as a stream. For every new or
replaced snapshot of feed F and date S, each calculation on F is recomputed
for business date S, and for S+1 while F has no snapshot on S+1 (the day
that falls back to S). Results replace their (date_calculated,
bonuscalculation1_id) slice and every recomputation is billed. The final
stored results equal a backfill over the same dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusgrid.jobs import RESULT_SLICE, BonusStore, run_calculations, run_ingest
from bonusgrid.plans import config as C
from bonusgrid.session import join_path
from bonusgrid.sources.tables import Tables

COMMITS_SCHEMA = (
    "feed string, snapshot_date date, delivery_id bigint, delivered_at timestamp, run bigint, rows bigint, "
    "committed_at timestamp"
)


def affected_runs(tables: Tables, store: BonusStore, landed: DataFrame) -> DataFrame:
    """Runs to recompute for landed snapshots: (calculation on the feed) x
    {S, S+1 when the feed has no snapshot on S+1}."""
    available = store.market().available
    landed = landed.select("feed", "snapshot_date").distinct()
    next_day = landed.select("feed", F.date_add("snapshot_date", 1).alias("snapshot_date")).join(
        available, ["feed", "snapshot_date"], "left_anti")
    dates = landed.unionByName(next_day).select("feed", F.col("snapshot_date").alias("as_of")).distinct()
    return C.runs_for(tables, dates)


def process_batch(tables: Tables, store: BonusStore, landed: DataFrame, batch_id: int) -> None:
    runs = affected_runs(tables, store, landed)
    if not runs.limit(1).collect():
        return
    failed = run_calculations(tables, store, runs).failures.withColumnRenamed("as_of", "date_calculated")
    # A later delivery may have emptied the snapshot that earlier results came from.
    stored = store.results.current_versions().where(F.col("rows") > 0).select(*RESULT_SLICE)
    store.results.write(tables.spark.createDataFrame([], store.results.schema), failed.join(stored, RESULT_SLICE).select(
        *RESULT_SLICE))


def run_calculate_stream(tables: Tables, store: BonusStore, increments: int = 2) -> None:
    """Land the snapshots in ``increments`` ingest runs (by arrival time) and
    recalculate after each, driven by a stream over the commit log."""
    spark = tables.spark
    ff = tables.feed_files
    bounds = ff.agg(F.min(F.unix_micros("delivered_at")).alias("lo"), F.max(F.unix_micros("delivered_at")).alias("hi")).collect()[0]
    checkpoint = join_path(store.root, "_checkpoints", "calculate_stream")
    for i in range(1, increments + 1):
        if bounds["lo"] is None:
            break
        cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) * i // increments
        run_ingest(tables.with_table("feed_files", ff.where(F.unix_micros("delivered_at") <= F.lit(cut))), store)
        stream = spark.readStream.schema(COMMITS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
            store.snapshots.commit_path)
        query = (
            stream.writeStream.foreachBatch(lambda df, bid: process_batch(tables, store, df, bid))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


__all__ = ["run_calculate_stream", "affected_runs", "dt"]
