"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame. Stages are
written to shared storage and read again, so a stage never repeats the work of
those before it and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusgrid.llm.common import read_table, stored
from bonusgrid.llm.decontamination import benchmark_matches
from bonusgrid.llm.line_dedup import deduplicate_lines
from bonusgrid.llm.packing import pack_documents
from bonusgrid.llm.quality import quality_score, train
from bonusgrid.llm.simhash import keep_one_per_group


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    score = quality_score(spark, train(docs, read_table(spark, tables, "labels")))
    return docs.where(score(F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that another document holds already; ``n_chars``
    follows the new text. Documents left without text stay, as equals of each other."""
    renewed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduplicate_lines(docs).select(
        *[renewed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return keep_one_per_group(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = read_table(spark, tables, "benchmark").select(
        "item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
    return docs.where(F.size(benchmark_matches(items)(F.col("text"))) == 0)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
