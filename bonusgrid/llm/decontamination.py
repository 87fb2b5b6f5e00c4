"""Finding benchmark items inside training documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusgrid.llm.common import binary_values, plain_words

SHINGLE_WORDS = 5
PASSAGE_WORDS = 128
PART_WORDS = 48
BLOCK_PARTS = 4
CHUNK_PASSAGES = 64
INDEX_BYTES = 1 << 20
K1, B = 1.2, 0.75

MATCHES = ("array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, "
           "first_word: long>>")


def shingles(tokens: list[bytes], words: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """Runs of ``words`` words; the whole sequence if it is shorter."""
    if len(tokens) < words:
        return {tuple(tokens)} if tokens else set()
    return set(zip(*(tokens[k:] for k in range(words))))


@dataclass
class BenchmarkIndex:
    """A BM25 inverted index of benchmark items with block maxima.

    Items are indexed in parts of at most ``PART_WORDS`` words. A term's impact
    on a part is its BM25 score divided by the score of the part's own text, so a
    passage that holds the whole part scores 1. Parts lie in blocks, for which
    every term's largest impact is kept.
    """

    threshold: float
    terms: dict[bytes, int] = field(default_factory=dict)
    items: dict[int, tuple] = field(default_factory=dict)

    @classmethod
    def build(cls, items: list[tuple[int, str, str | None]], threshold: float) -> BenchmarkIndex:
        index = cls(threshold)
        parts: list[Counter] = []
        index.part_items = []
        for item_id, question, answer in items:
            asked, answered = plain_words((question or "").encode()), plain_words((answer or "").encode())
            tokens = asked + answered
            if not tokens:
                continue
            key = len(index.items)
            index.items[key] = (item_id, shingles(asked), shingles(answered), len(tokens))
            count = math.ceil(len(tokens) / PART_WORDS)
            for k in range(count):
                parts.append(Counter(tokens[k * len(tokens) // count: (k + 1) * len(tokens) // count]))
                index.part_items.append(key)
        holders = Counter(t for part in parts for t in part)
        index.terms = {t: i for i, t in enumerate(holders)}
        mean = sum(p.total() for p in parts) / max(len(parts), 1)
        postings = defaultdict(list)
        for number, part in enumerate(parts):
            impacts = {
                t: math.log(1 + (len(parts) - holders[t] + 0.5) / (holders[t] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * part.total() / mean))
                for t, n in part.items()}
            own = sum(impacts.values())
            for t, impact in impacts.items():
                postings[index.terms[t]].append((number, impact / own))
        blocks = -(-len(parts) // BLOCK_PARTS)
        index.postings = [(np.array([p for p, _ in postings[t]]), np.array([i for _, i in postings[t]]))
                          for t in range(len(index.terms))]
        index.block_max = np.zeros((len(index.terms), blocks), np.float32)
        for t, (where, impact) in enumerate(index.postings):
            np.maximum.at(index.block_max[t], where // BLOCK_PARTS, impact)
        return index

    def candidates(self, tokens: list[bytes]) -> dict[int, tuple[float, int]]:
        """Items of which a passage reaches the threshold, with their best score
        and the first word of that passage."""
        return {key: max(((score, start) for start, score in found.items()), key=lambda b: b[0])
                for key, found in self.passages(tokens).items()}

    def passages(self, tokens: list[bytes]) -> dict[int, dict[int, float]]:
        """All passages that reach the threshold: their scores by item and first word.

        Passages of ``PASSAGE_WORDS`` words overlap by half. A block of parts is
        skipped if the block maxima of a passage's terms can't add up to the
        threshold; only what is left is scored. Long texts are read in chunks.
        """
        ids = np.fromiter(map(self.terms.get, tokens, repeat(-1)), np.int64, len(tokens))
        step = PASSAGE_WORDS // 2
        count = max(-(-len(tokens) // step) - 1, 1)
        found: dict[int, dict[int, float]] = defaultdict(dict)
        for first in range(0, count, CHUNK_PASSAGES):
            last = min(first + CHUNK_PASSAGES, count)
            known = np.flatnonzero(ids[first * step: (last + 1) * step] >= 0) + first * step
            # A word lies in the passage that begins with its half and in the one before.
            passage = np.concatenate([known // step, known // step - 1])
            pairs = np.unique((passage * len(self.terms) + np.tile(ids[known], 2))[(passage >= first) & (passage < last)])
            if not len(pairs):
                continue
            passage, term = np.divmod(pairs, len(self.terms))
            heads = np.flatnonzero(np.diff(passage, prepend=-1))
            live = np.add.reduceat(self.block_max[term], heads, axis=0) >= self.threshold - 1e-4
            for k in np.flatnonzero(live.any(axis=1)).tolist():
                query = term[heads[k]: heads[k + 1] if k + 1 < len(heads) else None]
                where = np.concatenate([self.postings[t][0] for t in query])
                impact = np.concatenate([self.postings[t][1] for t in query])
                kept = live[k][where // BLOCK_PARTS]
                scores = np.bincount(where[kept], impact[kept])
                for part in np.flatnonzero(scores >= self.threshold).tolist():
                    key, start = self.part_items[part], int(passage[heads[k]]) * step
                    found[key][start] = max(found[key].get(start, 0.0), float(scores[part]))
        return found

    def matches(self, text: bytes, overlap: float) -> list[tuple]:
        """Items whose question and answer both lie in the text around a passage, by
        the share of their five-word shingles found there (a shorter one must be there
        as a whole). Of an item's passages the
        best-scoring one that holds it is reported."""
        found = []
        tokens = plain_words(text)
        for key, passages in self.passages(tokens).items():
            item_id, question, answer, length = self.items[key]
            sizes = [len(next(iter(part), ())) for part in (question, answer)]
            for start, score in sorted(passages.items(), key=lambda p: (-p[1], p[0])):
                around = tokens[max(0, start - length): start + PASSAGE_WORDS + length]
                near = {size: shingles(around, size) for size in set(sizes) if size}
                shares = [len(part & near[size]) / len(part) if part else None
                          for part, size in zip((question, answer), sizes)]
                if all(share is None or share >= overlap for share in shares):
                    found.append((item_id, min(score, 1.0), *shares, start))
                    break
        return found


def benchmark_matches(items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> Callable[[Column], Column]:
    """A column function from a text to the benchmark items that it contains.

    ``items`` has ``item_id``, ``question`` and ``answer``; either text may be
    null or empty, and an item without words is never found. Each passage of a
    text queries the BM25 index for all items above ``threshold``; an item is
    reported if at least ``overlap`` of the five-word shingles of its question,
    and of its answer, are there; shorter ones must be there as a whole. Matches are an array, empty for a null text.

    The items are indexed in blocks of about ``INDEX_BYTES`` of text, so what is
    built and broadcast at once stays bounded however large the benchmark is;
    every text meets every block.
    """
    spark = items.sparkSession
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "question", "answer")
    total = texts.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    blocks = total // INDEX_BYTES + 1
    found = []
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = BenchmarkIndex.build(sorted(map(tuple, rows), key=repr), threshold)
        found.append(_searcher(spark.sparkContext.broadcast(index), overlap))
    return lambda text: F.concat(*[f(text.cast("binary")) for f in found])


def _searcher(index: Broadcast, overlap: float) -> Callable[[Column], Column]:
    names = ["item_id", "score", "question_overlap", "answer_overlap", "first_word"]
    kind = pa.list_(pa.struct(list(zip(names, [pa.int64(), *[pa.float64()] * 3, pa.int64()]))))

    @F.arrow_udf(MATCHES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(names, m)) for m in index.value.matches(t, overlap)]
                            for t in binary_values(texts)], kind)

    return search
