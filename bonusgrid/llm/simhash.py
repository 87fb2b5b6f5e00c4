"""Near-duplicate detection by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusgrid.llm.common import binary_values, slices, stored
from bonusgrid.llm.components import component_roots

SEED = 42
PIECE_BYTES = 1 << 20
# Buckets up to this many different fingerprints are compared inside one task
# (about a second of vectorised work); larger ones are linked through shared
# neighbours, which spreads over the cluster.
BUCKET_LIMIT = 1 << 15

_hash = partial(xxhash.xxh64_intdigest, seed=SEED)
_blank = re.compile(rb"[\x20\x09-\x0D]")
_LANES = np.uint64(0x0101010101010101)


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a piece of about a megabyte at a time."""
    start = 0
    while start < len(text):
        cut = _blank.search(text, start + PIECE_BYTES) if len(text) - start > PIECE_BYTES else None
        end = cut.start() if cut else len(text)
        yield text[start:end].lower().split()
        start = end


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    padded = padded.reshape(-1, 255)
    counts = np.zeros(64, np.int64)
    for bit in range(8):
        # Eight byte-wide counters in each word; 255 rows cannot overflow them.
        lanes = ((padded >> np.uint64(bit)) & _LANES).sum(axis=1)
        counts[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, repeats included.

    A bit is set if more than half of the shingles' hashes have it set. A text
    of fewer words than a shingle has one shingle, a text without words gives 0.
    """
    counts, total, tail = np.zeros(64, np.int64), 0, []
    for words in _word_runs(text):
        words = tail + words
        shingles = zip(*(words[k:] for k in range(shingle_words)))
        n = max(0, len(words) - shingle_words + 1)
        if n:
            counts += _bit_counts(np.fromiter(map(_hash, map(b" ".join, shingles)), np.uint64, n))
            total += n
        tail = words[max(0, len(words) - shingle_words + 1):]
    if not total and tail:
        return _hash(b" ".join(tail))
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > total).tolist())


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash`` (the 64 bits as a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = [simhash(t, shingle_words) for t in binary_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "simhash"])

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    return source.mapInArrow(compute, "doc_id long, simhash long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit values at ``radius`` or fewer differing
    bits agree on all bits of at least one mask.

    Every bit position gets a non-zero vector of ``radius + 1`` bits, dealt
    evenly. Mask ``v`` holds the positions whose vector has an odd overlap with
    ``v``. The vectors of ``radius`` positions never span the whole space, so
    some ``v`` is orthogonal to all of them: its mask leaves all differing
    positions out.
    """
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(64) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links each value of a bucket to the smallest one that it reaches within the
    bucket by steps of at most ``radius`` bits. Linear memory, no list of pairs."""
    rest = np.unique(values)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            near = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield from ((int(v), int(first)) for v in found)


def _points_around(values: DataFrame, radius: int) -> DataFrame:
    """Every value's points at up to half of ``radius`` from it, rounded up;
    ``near`` marks those at up to half of it, rounded down. Two values within
    the radius share a point that is near one of them."""
    points = values.select("simhash", F.col("simhash").alias("point"), F.lit(0).alias("next"), F.lit(0).alias("flips"))
    for _ in range(radius - radius // 2):
        # Bit 64 stands for no further flip.
        points = points.select("*", F.explode(F.sequence(F.least("next", F.lit(64)), F.lit(64))).alias("bit")).select(
            "simhash",
            F.when(F.col("bit") < 64, F.col("point").bitwiseXOR(F.expr("shiftleft(1L, bit)")))
            .otherwise(F.col("point")).alias("point"),
            (F.col("bit") + 1).alias("next"), (F.col("flips") + (F.col("bit") < 64).cast("int")).alias("flips"))
    return points.select("simhash", "point", (F.col("flips") <= radius // 2).alias("near"))


def fingerprint_links(values: DataFrame, radius: int = 3, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges (``a``, ``b``) that connect exactly those fingerprints of ``values``
    (distinct, column ``simhash``) which are joined by steps of ``radius`` bits.

    Fingerprints are dealt into one bucket per covering mask. Buckets of one
    fingerprint are dropped, others are linked inside a task. A bucket with more
    than ``bucket_limit`` fingerprints is never gathered: two values within the
    radius share a point at half the radius from one and the rest from the
    other, so its members are joined on such points instead.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    dealt = values.select("simhash", F.posexplode(masks).alias("mask", "bits")).select(
        "simhash", "mask", F.col("simhash").bitwiseAND(F.col("bits")).alias("bucket"))
    sizes = dealt.groupBy("mask", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(dealt.join(sizes, ["mask", "bucket"]), "buckets")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for m in batch.column(0) for e in bucket_links(m.values.to_numpy(), radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[0] for e in found], pa.int64()), pa.array([e[1] for e in found], pa.int64())], ["a", "b"])

    small = (members.where(F.col("members") <= bucket_limit).groupBy("mask", "bucket")
             .agg(F.collect_list("simhash").alias("values")).select("values").mapInArrow(link, "a long, b long"))
    large = members.where(F.col("members") > bucket_limit).select("simhash").distinct()
    points = _points_around(large, radius)
    centres = points.where("near").groupBy("point").agg(F.min("simhash").alias("centre"))
    return small.unionByName(
        points.join(centres, "point").where("simhash <> centre")
        .select(F.col("simhash").alias("a"), F.col("centre").alias("b")))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3,
                    bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. A null text counts as empty; all texts without
    words share fingerprint 0. Rows that repeat a doc_id each get their row. A
    row without a doc_id links others but is never a component's name, which
    stays null if no member has an id.

    Copies share a fingerprint and are reduced to one before any comparison.
    """
    rows = stored(fingerprints(documents, shingle_words), "simhash")
    values = stored(rows.groupBy("simhash").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = component_roots(fingerprint_links(values, radius, bucket_limit))
    rooted = values.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "root", F.coalesce("root", "simhash"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("simhash", "component_id")
    return rows.join(named, "simhash").select("doc_id", "simhash", "component_id")


def keep_one_per_group(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without those whose near-duplicate group has a smaller doc_id.

    Rows without a doc_id can't be named for removal and stay; rows that repeat
    a doc_id stay or go together.
    """
    dropped = near_duplicates(documents, **options).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
