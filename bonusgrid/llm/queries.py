"""The operators applied to a folder of tables.

Every function takes (spark, tables) and reads whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusgrid.llm.common import read_table
from bonusgrid.llm.decontamination import benchmark_matches
from bonusgrid.llm.exact_dedup import exact_duplicates
from bonusgrid.llm.language import language
from bonusgrid.llm.language import train as train_language
from bonusgrid.llm.license_scan import license_notices
from bonusgrid.llm.license_texts import NOTICES
from bonusgrid.llm.line_dedup import deduplicate_lines
from bonusgrid.llm.packing import pack_documents
from bonusgrid.llm.passages import remove_repeated_passages
from bonusgrid.llm.quality import quality_score, train
from bonusgrid.llm.simhash import near_duplicates
from bonusgrid.llm.url_filter import Rule, judge_urls

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def fold(key: Column, folds: int) -> Column:
    """The fold of a row, by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document.

    The classifier learns from labelled documents outside fold 1 of 3; those in
    it are marked ``held_out``, so their labels measure it.
    """
    documents = read_table(spark, tables, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    score = quality_score(spark, train(documents, read_table(spark, tables, "labels").where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash, in hexadecimal, and the smallest doc_id of its group."""
    found = near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """One row per document and benchmark item that it contains, with the passage's
    BM25 score and the share of the item's five-word shingles found."""
    items = read_table(spark, tables, "benchmark").select(
        "item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
    documents = read_table(spark, tables, "documents")
    return documents.select("doc_id", F.explode(benchmark_matches(items)(F.col("text"))).alias("match")).select(
        "doc_id", "match.item_id", "match.score", F.col("match.question_overlap").alias("overlap"),
        "match.first_word")


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of all with an equal text."""
    return exact_duplicates(read_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents' tokens in sequences of at most 4096, one row per piece."""
    return pack_documents(read_table(spark, tables, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document has and loses, and the checksum of what stays."""
    return deduplicate_lines(read_table(spark, tables, "documents")).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, ``und`` where it has no letter.

    The centroids are learned outside fold 2 of 4; documents in it are marked
    ``held_out``. ``rejected`` marks texts unlike all languages learned.
    """
    documents = read_table(spark, tables, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    found = language(spark, train_language(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), found(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.coalesce("found.nearest", F.lit("und")).alias("lang_pred"),
        F.col("found.likeness").alias("score"), (~F.col("found.accepted")).alias("rejected"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = judge_urls(read_table(spark, tables, "pages"), URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "difference")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """One row per licence notice found in a document, with the share of the notice
    that matched and where it stands."""
    notices = license_notices(spark, NOTICES)
    return read_table(spark, tables, "documents").select(
        "doc_id", F.explode(notices(F.col("text"))).alias("notice")).select("doc_id", "notice.*")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes each document has and loses to passages of 100 bytes or more that
    occurred before, and the checksum of what stays."""
    return remove_repeated_passages(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
