"""Removing lines that recur across documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusgrid.llm.common import BLANKS


def line_key(line: Column) -> Column:
    """A line without surrounding ASCII white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # For pure ASCII, lower() does the same and is much faster.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def deduplicate_lines(documents: DataFrame, min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """``documents`` as structs in column ``document``, with their remaining
    ``text``, ``n_lines`` before dropping and ``n_dropped``.

    Lines are compared by :func:`line_key`. A key of at least ``min_length``
    code points that ``min_documents`` or more different doc_ids hold loses all
    its lines except those in the smallest of these doc_ids, repeats there
    included. Remaining lines keep their order. A null text counts as one empty
    line. Rows without a doc_id count for no line and keep all of theirs.

    Only hashes of lines (96 bits) and positions are shuffled: counting is
    combined before it moves, and a line that a third of all documents share is
    joined, which adaptive execution splits, never gathered. Texts move once, to
    meet their dropped positions. A document's lines are only put together
    within its own row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    held = documents.select(F.struct("*").alias("document"), text.alias("text"), F.col("doc_id").alias("doc_id"),
                            F.xxhash64(text).alias("version"))
    lines = (
        held.where(F.col("doc_id").isNotNull())
        .select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .where(F.length("line") >= min_length)
        .select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_length)
        .select("doc_id", "version", "position", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))
    )
    repeated = lines.groupBy("h1", "h2").agg(
        F.count_distinct("doc_id").alias("holders"), F.min("doc_id").alias("first")).where(
        F.col("holders") >= min_documents)
    dropped = (
        lines.join(repeated, ["h1", "h2"]).where("doc_id <> first")
        .groupBy("doc_id", "version").agg(F.collect_set("position").alias("dropped"))
    )
    split = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("dropped"))
    return held.join(dropped, ["doc_id", "version"], "left").select(
        "document",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda p: F.get(split, p)), "\n")).alias("text"),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
