"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusgrid.llm.common import binary_values, bounded_sample, slices

FEATURES = 1 << 13
PIECE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Digits, signs and white space say nothing about a language.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: bytes) -> np.ndarray:
    """How often a text's n-grams of two and three bytes occur, hashed to
    ``FEATURES`` places. Letters count in lower case, whatever parts them as one space."""
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(text), PIECE_BYTES):
        piece = b" ".join(text[start: start + PIECE_BYTES].decode("utf-8", "ignore").lower().encode().translate(
            _LETTERS).split())
        symbols = np.frombuffer(b" " + piece + b" ", np.uint8).astype(np.uint64)
        pairs = symbols[:-1] << np.uint64(8) | symbols[1:]
        triples = pairs[:-1] << np.uint64(8) | symbols[2:] | np.uint64(1 << 24)
        code = np.concatenate([pairs, triples]) * _MIX >> np.uint64(64 - 13)
        counts += np.bincount(code.astype(np.int64), minlength=FEATURES)
    return counts


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of n-gram counts, of length one (zero if nothing counts)."""
    vector = np.log1p(counts) * rarity
    return vector / (np.linalg.norm(vector) or 1.0)


def centroids(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors by k-means on cosine. It starts from the first
    vector and adds the one least like those chosen; empty clusters are dropped."""
    chosen = vectors[:1]
    while len(chosen) < min(clusters, len(vectors)):
        chosen = np.vstack([chosen, vectors[(vectors @ chosen.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ chosen.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        chosen = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return chosen


@dataclass(frozen=True)
class LanguageModel:
    rarity: np.ndarray
    languages: list[str]
    centres: np.ndarray

    def nearest(self, text: bytes) -> tuple[str | None, float]:
        if not self.languages:
            return None, 0.0
        likeness = self.centres @ weighted(gram_counts(text), self.rarity)
        best = int(likeness.argmax())
        return self.languages[best], min(max(float(likeness[best]), 0.0), 1.0)


def train(documents: DataFrame, clusters: int = 4, per_language: int = 400) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of all rows in which neither is null.

    The rarity of n-grams is counted over all of these documents: every task sums
    its own, and only sums per place are shuffled. ``clusters`` centroids per
    language are fitted on about ``per_language`` of its documents, each language
    in a task of its own, so a fit's size is fixed. What reaches the driver is one
    number per place and one vector per centroid.
    """
    known = documents.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).where(
        "lang is not null and text is not null")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += gram_counts(text) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(FEATURES + 1)), pa.array(np.append(total, rows))], ["place", "documents"])

    sums = known.select("text").mapInArrow(holders, "place long, documents long").groupBy("place").agg(
        F.sum("documents").alias("documents")).toArrow().sort_by("place")
    counted = sums.column("documents").to_numpy() if sums.num_rows else np.zeros(FEATURES + 1)
    rarity = np.log((1 + counted[-1]) / (1 + counted[:-1])) + 1

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        vectors = np.stack([weighted(gram_counts(t), rarity) for t in table.column("text").to_pylist()])
        found = centroids(vectors.astype(np.float32), clusters)
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(found),
                         "centre": pa.array(list(found), pa.list_(pa.float32()))})

    sample = bounded_sample(known.select("doc_id", "lang", "text"), "doc_id", "lang", per_language)
    fitted = sample.groupBy("lang").applyInArrow(fit, "lang string, centre array<float>").toArrow().to_pylist()
    fitted.sort(key=lambda row: (row["lang"], row["centre"]))
    return LanguageModel(rarity, [row["lang"] for row in fitted],
                         np.array([row["centre"] for row in fitted]).reshape(-1, FEATURES))


def language(spark: SparkSession, model: LanguageModel, least_likeness: float = 0.1) -> Callable[[Column], Column]:
    """A column function from a text to ``nearest`` (the language of the closest
    centroid), ``likeness`` (its cosine, 0 to 1) and ``accepted``: whether the text
    is close enough to be taken for that language.

    A text that is null or has no letter gives a null language. Whole texts are read.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("nearest", pa.string()), ("likeness", pa.float64())])

    @F.arrow_udf("struct<nearest: string, likeness: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([dict(zip(("nearest", "likeness"), shared.value.nearest(t))) for t in binary_values(texts)],
                           kind)

    def column(text: Column) -> Column:
        found = predict(text.cast("binary"))
        lettered = F.coalesce(text.rlike("\\p{L}"), F.lit(False))
        return F.when(lettered, F.struct(
            found["nearest"].alias("nearest"), found["likeness"].alias("likeness"),
            (found["likeness"] >= least_likeness).alias("accepted"))).otherwise(F.struct(
                F.lit(None).cast("string").alias("nearest"), F.lit(0.0).alias("likeness"),
                F.lit(False).alias("accepted")))

    return column
