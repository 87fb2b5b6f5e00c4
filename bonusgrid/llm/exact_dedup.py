"""Exact deduplication by sorting normalised texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.llm.common import BLANK_RUN, stored

HEAD = 16

# Reference statement of the result over a table ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def sorted_runs(documents: DataFrame) -> DataFrame:
    """Every document with its run of equal texts in content order: ``keep_id``, the
    run's smallest doc_id, its ``group_size``, the document's ``place`` in it, and
    whether the text was ``spread`` over several runs.

    Sampled splitters deal the texts into ranges, each range is sorted with
    spilling, and the window compares whole neighbouring texts. Splitters are drawn
    over a text's first characters and its hash, since whole texts in the sample
    would swamp the driver. A text is one run, unless it fills more than a range:
    then its key ends in one of as many parts as it would fill ranges. There are
    fewer such texts than ranges, so they can be broadcast at any size of input.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(
        F.col("doc_id").alias("doc_id"),
        F.regexp_replace(F.coalesce("text", F.lit("")), BLANK_RUN, " ").alias("text")).withColumns(
        {"head": F.substring("text", 1, HEAD), "hash": F.xxhash64("text")})
    fills = F.count("*") / F.lit(max(documents.count(), 1) / ranges)
    large = texts.groupBy("hash").agg(F.ceil(fills).alias("parts")).where("parts > 1")
    dealt = texts.join(F.broadcast(large), "hash", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)))
    run = Window.partitionBy("head", "hash", "part", "text").orderBy(F.col("doc_id").asc_nulls_last())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return dealt.repartitionByRange("head", "hash", "part").select(
        "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.min("doc_id").over(whole).alias("keep_id"), F.count("*").over(whole).alias("group_size"),
        F.row_number().over(run).alias("place"), F.col("parts").isNotNull().alias("spread"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the smallest doc_id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once each run of ASCII white space is
    one space; null counts as empty. ``kept`` marks exactly one row per text,
    also where rows repeat a doc_id or have none (those sort last).

    Copies are found as neighbours by :func:`sorted_runs`. Only the few texts that
    fill several ranges have runs to merge, one row for each.
    """
    rows = stored(sorted_runs(documents), "runs")
    merged = rows.where("spread AND place = 1").groupBy("text_sha256").agg(
        F.min("keep_id").alias("first_id"), F.sum("group_size").alias("copies"))
    keep_id = F.coalesce("first_id", "keep_id")
    return rows.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("copies", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256")
