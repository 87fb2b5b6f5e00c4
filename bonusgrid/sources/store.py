"""Versioned Parquet storage with a commit log.

Every write goes to a fresh ``run=<id>`` partition below its slice (e.g.
``feed=.../snapshot_date=...`` or ``date_calculated=.../bonuscalculation1_id=...``)
and is appended, never written in place. Only after the data is complete is
one commit row per slice appended to ``_commits``. Readers take, per slice,
the newest committed version and read only its partition. Hence:

* a job stopped at any point leaves nothing visible (its data has no commit);
* a rerun replaces a slice completely, also when it has fewer rows or none
  (the commit of an empty version empties the slice);
* reruns and restarts are idempotent, and nothing is ever deleted, so the
  files a job did not create are never touched.

The commit log holds one row per slice version, so it stays small enough to
broadcast; Spark then prunes the data partitions to the committed ones.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from bonusgrid.operators.joins import checked_broadcast
from bonusgrid.session import join_path, path_exists

RUN_COLUMN = "run"


def new_run_id() -> int:
    """A new version id; ids grow with time, so the newest commit wins."""
    return time.time_ns()


class SliceTable:
    """A Parquet table replaced slice by slice through committed versions.

    ``slice_columns`` name a slice; ``version_columns`` (besides the run id)
    further qualify a version, e.g. the delivery a snapshot came from, and
    ``order_columns`` decide which committed version of a slice is current
    (the run id breaks ties).
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, slice_columns: Sequence[str],
                 version_columns: Sequence[str] = (), order_columns: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.slice_columns = list(slice_columns)
        self.version_columns = list(version_columns)
        self.order_columns = list(order_columns)
        self.commit_path = join_path(path, "_commits")

    # Writing ---------------------------------------------------------------
    def write(self, data: DataFrame, versions: DataFrame, run_id: int | None = None,
              compression: str = "snappy") -> int:
        """Append ``data`` as a new version of every slice in ``versions`` and
        commit them. ``versions`` holds the slice, version and order columns
        of every slice being replaced, including slices that get no rows."""
        run_id = run_id or new_run_id()
        partition_cols = self.slice_columns + self.version_columns + [RUN_COLUMN]
        columns = [f.name for f in self.schema.fields if f.name not in partition_cols]
        (
            data.select(*columns, *self.slice_columns, *self.version_columns)
            .withColumn(RUN_COLUMN, F.lit(run_id).cast("bigint"))
            # Keeps a slice's rows together but lets adaptive execution split a large one.
            .hint("rebalance", *[F.col(c) for c in self.slice_columns])
            .write.mode("append").partitionBy(*partition_cols).option("compression", compression).parquet(self.path)
        )
        # Counted from the files written, which reads no column, instead of computing the data again.
        keys = self.slice_columns + self.version_columns
        counts = self.read_all().where(F.col(RUN_COLUMN) == run_id).groupBy(*keys).agg(F.count("*").alias("rows"))
        commits = (
            versions.select(*keys, *[c for c in self.order_columns if c not in keys]).distinct()
            .join(counts, keys, "left")
            .select(*keys, *[c for c in self.order_columns if c not in keys],
                    F.lit(run_id).cast("bigint").alias(RUN_COLUMN),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.current_timestamp().alias("committed_at"))
        )
        commits.coalesce(1).write.mode("append").parquet(self.commit_path)
        return run_id

    # Reading ---------------------------------------------------------------
    def commits(self) -> DataFrame | None:
        if not path_exists(self.spark, self.commit_path):
            return None
        return self.spark.read.parquet(self.commit_path)

    def current_versions(self) -> DataFrame | None:
        """The newest committed version of each slice, with its row count."""
        commits = self.commits()
        if commits is None:
            return None
        newest = Window.partitionBy(*self.slice_columns).orderBy(
            *[F.col(c).desc() for c in self.order_columns], F.col(RUN_COLUMN).desc()
        )
        return commits.withColumn("__rn", F.row_number().over(newest)).where("__rn = 1").drop("__rn")

    def read_all(self) -> DataFrame:
        """Every stored version (committed or not), with partition columns.

        ``schema`` must name the slice and version columns too."""
        full = StructType(list(self.schema.fields) + [StructField(RUN_COLUMN, LongType(), True)])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)

    def current(self, within: DataFrame | None = None) -> DataFrame:
        """Rows of the current version of every slice, or only of the slices whose
        values ``within`` lists, for some of the slice columns; others aren't read."""
        versions = self.current_versions()
        columns = [f.name for f in self.schema.fields]
        if versions is None:
            return self.spark.createDataFrame([], self.schema)
        keys = self.slice_columns + self.version_columns + [RUN_COLUMN]
        live = versions.where(F.col("rows") > 0).select(*keys)
        if within is not None:
            live = live.join(checked_broadcast(within.distinct()), within.columns, "left_semi")
        live = checked_broadcast(live)
        return self.read_all().join(live, keys, "left_semi").select(*columns)


def replace_slices(history: DataFrame, new_rows: DataFrame, slices: DataFrame, slice_columns: Sequence[str]) -> DataFrame:
    """``history`` with every slice listed in ``slices`` replaced by ``new_rows``
    (a listed slice without new rows ends up empty); other rows stay as they are."""
    keys = list(slice_columns)
    kept = history.join(checked_broadcast(slices.select(*keys).distinct()), keys, "left_anti").select(*history.columns)
    return kept.unionByName(new_rows.select(*history.columns))


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a plain Parquet table (e.g. billing or a failure log)."""
    df.write.mode("append").parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


__all__ = ["SliceTable", "replace_slices", "append_table", "read_table_or_empty", "new_run_id", "TimestampType"]
