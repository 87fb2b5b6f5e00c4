"""A text quality classifier: naive Bayes features with a linear support vector machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusgrid.llm.common import binary_values, bounded_sample, slices

FEATURE_BITS = 18
PIECE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _grams(symbols: np.ndarray, length: int, kind: int) -> np.ndarray:
    """Hashes of all n-grams of one length, as feature numbers."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    code = symbols[:n].astype(np.uint64)
    for k in range(1, length):
        code = code * np.uint64(257) + symbols[k: n + k]
    return (((code + np.uint64(kind << 40)) * _MIX) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _shapes(words: list[bytes]) -> np.ndarray:
    """One symbol per word: repeats the word before (1), all capitals (2), other (3)."""
    return np.array([1 if w == before else 2 if len(w) > 1 and w.isupper() else 3
                     for before, w in zip([b"", *words], words)], np.uint64)


def features(text: bytes) -> np.ndarray:
    """The sorted numbers of the n-grams that a text has: three bytes in a row,
    and one to four word shapes in a row. Long texts are read in pieces."""
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for start in range(0, len(text), PIECE_BYTES):
        piece = text[start: start + PIECE_BYTES]
        seen[_grams(np.frombuffer(piece, np.uint8), 3, 0)] = True
        shapes = _shapes(piece.split())
        for length in range(1, 5):
            seen[_grams(shapes, length, length)] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    """Per feature the class log-count ratio and its product with the learned weight."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, found: np.ndarray) -> float:
        norm = float(np.sqrt(np.square(self.ratios[found]).sum()))
        return float(self.weights[found].sum()) / norm + self.bias if norm else self.bias


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 15, seed: int = 7) -> QualityModel:
    """Fits the model on feature lists and labels (1 good, 0 bad).

    Indicators are scaled by the log ratio of their smoothed counts in both
    classes and each row to length one. The hinge loss is then minimised by
    dual coordinate descent: one dual variable per row, each set to its optimum
    in turn. With one class only, or no rows, the bias alone decides.
    """
    size = 1 << FEATURE_BITS
    signs = np.where(labels == 1, 1.0, -1.0)
    if not len(rows) or abs(signs.sum()) == len(signs):
        return QualityModel(np.zeros(size), np.zeros(size), float(signs[0]) if len(rows) else 0.0)
    good, bad = np.ones(size), np.ones(size)
    for found, sign in zip(rows, signs):
        (good if sign > 0 else bad)[found] += 1
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    values = [ratios[found] / max(np.linalg.norm(ratios[found]), 1e-12) for found in rows]
    weights, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            found, value, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[found] @ value + bias) - 1
            # Rows have length one, plus one for the bias.
            step = min(max(dual[i] - slope / 2, 0.0), cost) - dual[i]
            if step:
                weights[found] += step * sign * value
                bias += step * sign
                dual[i] += step
    return QualityModel(ratios, weights * ratios, bias)


def train(documents: DataFrame, labels: DataFrame, per_label: int = 4_000) -> QualityModel:
    """Fits on about ``per_label`` documents of each label (columns ``doc_id`` and
    ``quality`` of ``labels``); that bound keeps the fit's memory and time fixed.

    Labels other than 0 and 1 and null keys are left out. Features are computed
    where the texts lie; only feature numbers reach the driver. A document with
    several labels is used once for each.
    """
    known = labels.select("doc_id", F.col("quality").alias("quality")).where("quality in (0, 1)")
    sample = bounded_sample(known, "doc_id", "quality", per_label)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(t).astype(np.int32) for t in binary_values(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                ["doc_id", "quality", "features"])

    # The sample's size is bounded by per_label, so it can be sent to every task.
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(sample), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
    table = texts.mapInArrow(extract, "doc_id long, quality int, features array<int>").toArrow()
    # A fixed order makes the fit repeatable.
    table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")]).combine_chunks()
    rows = [v.values.to_numpy() for v in table.column("features")]
    return fit(rows, table.column("quality").to_numpy())


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A column function from a text to its quality, 0 to 1; good from 0.5 on.

    Whole texts are read; a null text counts as empty, which has no features and
    is scored by the bias alone.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            margins = np.array([shared.value.margin(features(t)) for t in binary_values(texts)])
            yield pa.array(1 / (1 + np.exp(-2 * margins)), pa.float64())

    return lambda text: scored(text.cast("binary"))
