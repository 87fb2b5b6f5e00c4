"""Helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusgrid.session import fresh_subdir

# ASCII white space, as a character set and as a regular expression.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"

_plain = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                         string.ascii_lowercase.encode() + b" " * len(string.punctuation))


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: later reads survive lost executors without recomputing
    what came before. The files are removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, name)
    df.write.parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(ids: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all of them where there are fewer.

    Rows are picked by a hash of ``key``, so the same rows give the same sample
    in any order and on any cluster. Only the label counts are aggregated; no
    label's rows meet in one task.
    """
    counts = ids.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("__rows"))
    share = (F.xxhash64(F.col(key), F.lit("sample")) / F.lit(2.0**64)) + 0.5
    # One row per label: sent to the rows, which therefore aren't shuffled by label.
    return ids.join(F.broadcast(counts), label).where(share * F.col("__rows") < per_label).drop("__rows")


def binary_values(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The values of a binary column, null as empty."""
    return [v or b"" for v in column.to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    """The lower-case words of a UTF-8 text, parted by ASCII white space and punctuation."""
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().encode()
    return text.translate(_plain).split()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Arrow batches in slices of at most ``rows`` rows, to bound working memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
