"""Spark session helpers and the shared storage folder."""

from __future__ import annotations

import os
import uuid
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE for runtime join and partition choices,
# UTC as the session clock (business dates are derived explicitly).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app_name: str = "bonusgrid", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stores, streaming checkpoints and lineage cuts all live below it, so they
    survive the loss of any executor. Raises if the session names none.
    """
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        # Fall back to the session's warehouse, which a cluster keeps on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the store")
        value = warehouse.rstrip("/") + "/_bonusgrid_shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own in the shared folder and read back.

    Later steps read columns instead of computing them again, also after an
    executor is lost, and Spark knows the table's size when it plans joins. The
    files go when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, name)
    df.write.parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def open_input(path: str) -> BinaryIO:
    """A file to read from any position, on the file system that its path names."""
    if is_local_path(path):
        return open(local_fs_path(path), "rb")
    from pyarrow.fs import FileSystem

    filesystem, inner = FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def open_output(root: str, relative: str) -> BinaryIO:
    """A stream to a new file below ``root``, on the file system that it names."""
    if is_local_path(root):
        target = os.path.join(local_fs_path(root), relative)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        return open(target, "wb")
    from pyarrow.fs import FileSystem

    filesystem, base = FileSystem.from_uri(root)
    target = f"{base.rstrip('/')}/{relative}"
    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
    return filesystem.open_output_stream(target)
