"""The tree of shared beginnings of conversations.

A language model that keeps its state at the nodes of this tree reads every
shared beginning once. Most conversations soon part from all others, so a
count-min sketch of all beginnings comes first: where it counts one, no other
conversation begins so, and the rest of the conversation is a chain of nodes
that is known without meeting other rows. Only beginnings that may be shared
are shuffled and grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusgrid.llm.common import stored
from bonusgrid.llm.ordering import running

# The sketch has two rows of four cells per beginning, up to this many in a row. A larger
# corpus fills it, so that more beginnings are grouped exactly; the result is the same.
MAX_CELLS = 1 << 26
CHUNK = 1 << 16
NODE = ["d1", "d2", "depth"]


def _cells(batch: pa.RecordBatch, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of digests in both rows of the sketch."""
    return tuple((batch.column(n).to_numpy() & (cells - 1)) + k * cells for k, n in enumerate(("d1", "d2")))


def _sketch(prefixes: DataFrame, cells: int) -> np.ndarray:
    """For every cell, whether two or more beginnings fell into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            for touched in _cells(batch, cells):
                touched, times = np.unique(touched, return_counts=True)
                counts[touched] = np.minimum(counts[touched] + np.minimum(times, 2), 2)
        for start in range(0, len(counts), CHUNK):
            if counts[start: start + CHUNK].any():
                yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([counts[start: start + CHUNK].tobytes()])],
                                                 ["start", "counts"])

    def merge(chunk: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK, np.uint8)
        for part in chunk.column("counts"):
            total = np.minimum(total + np.frombuffer(part.as_buffer(), np.uint8), 2)
        return pa.table({"start": chunk.column("start").slice(0, 1), "several": [np.packbits(total > 1).tobytes()]})

    merged = prefixes.select("d1", "d2").mapInArrow(count, "start long, counts binary").groupBy("start").applyInArrow(
        merge, "start long, several binary")
    several = np.zeros(2 * cells // 8, np.uint8)
    # At most 2 * MAX_CELLS bits.
    for row in merged.toLocalIterator():
        several[row.start // 8: row.start // 8 + CHUNK // 8] = np.frombuffer(row.several, np.uint8)
    return several


def _proven_alone(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` and ``depth`` of beginnings that no other conversation has."""
    cells = 1 << min(MAX_CELLS.bit_length() - 1, max(16, (4 * prefixes.count()).bit_length()))
    several = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, cells))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = several.value
        for batch in batches:
            first, second = ((bits[c >> 3] >> (7 - (c & 7)).astype(np.uint8)) & 1 for c in _cells(batch, cells))
            yield batch.filter(pa.array((first & second) == 0)).select(["conv_id", "depth"])

    return prefixes.select("conv_id", "depth", "d1", "d2").mapInArrow(screen, "conv_id long, depth long")


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the conv_ids that end there, ascending and comma-joined.

    The ids of a node are streamed through one hash, never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            columns = [batch.column(k).to_pylist() for k in range(4)]
            for *key, conv_id in zip(*columns):
                if key == node:
                    state.update(b",%d" % conv_id)
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, sha256(b"%d" % conv_id)
            yield _ended(done)
        if node:
            yield _ended([(*node, state.hexdigest())])

    return ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        run, "d1 long, d2 long, depth long, ends_sha256 string")


def _ended(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NODE, "ends_sha256"])


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``position`` (1, 2, ... without gaps), ``role`` and
    ``text``; null roles and texts count as empty. A conversation without turns
    has one row with a null position. Rows without a conv_id are ignored, repeated
    rows count once, and of several turns at one position one counts, always the
    same. No conversations give no rows.

    A node's members are the conversations that begin with it; the root, depth 0,
    has all. Returned are ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in
    the subtree, itself included), ``saved_tokens`` (bytes of turns in the subtree
    that needn't be read again) and ``ends_sha256`` (digest of the members that end
    here).
    """
    role, text, position = (F.coalesce(c, F.lit(v)) for c, v in (("role", ""), ("text", ""), ("position", 0)))
    depth = position.cast("long")
    # Only digests and lengths of turns are shuffled.
    turn = F.struct(F.xxhash64(depth, role, text).alias("h1"), F.xxhash64(text, F.lit("second"), role, depth).alias("h2"),
                    F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), depth.alias("depth"), turn.alias("turn")).where(
        "conv_id is not null and depth > 0").groupBy("conv_id", "depth").agg(F.min("turn").alias("turn")).select(
        "conv_id", "depth", "turn.*").withColumns({"d1": F.col("h1"), "d2": F.col("h2")})
    # A beginning's digest joins those of its turns, each of which tells its position.
    prefixes = stored(running(rows, "conv_id", "depth", ["d1", "d2"], F.bit_xor, lambda a, b: a.bitwiseXOR(b)).select(
        "conv_id", *NODE, "bytes", F.col("d1").bitwiseXOR(F.col("h1")).alias("p1"),
        F.col("d2").bitwiseXOR(F.col("h2")).alias("p2")), "beginnings")

    tails = _proven_alone(prefixes).groupBy("conv_id").agg(F.min("depth").alias("tail"))
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    convs = stored(
        turns.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        .join(lengths, "conv_id", "left").join(tails, "conv_id", "left")
        .select("conv_id", F.coalesce("turns", F.lit(0).cast("long")).alias("turns"), "tail"), "conversations")
    zero = F.lit(0).cast("long")
    roots = convs.select("conv_id", zero.alias("d1"), zero.alias("d2"), zero.alias("depth"), zero.alias("bytes"),
                         F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"), "turns", "tail")
    known = prefixes.join(convs, "conv_id")
    alone = F.col("depth") >= F.col("tail")
    shared = stored(known.where(~F.coalesce(alone, F.lit(False))).unionByName(roots), "shared")
    heads = known.where("depth = tail").select("conv_id", "p1", "p2", "depth")

    nodes = stored(shared.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.min("p1").alias("p1"), F.min("p2").alias("p2")), "nodes")
    parent = [F.col("p1").alias("d1"), F.col("p2").alias("d2"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").select(*parent).unionByName(heads.select(*parent)).groupBy(*NODE).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)), "nodes")

    # Each node's saving and each leaf is counted at one conversation, the node's first,
    # and handed to all beginnings of that conversation.
    own = F.col("first") == F.col("conv_id")
    ends_here = (F.col("depth") == F.col("tail") - 1) | ((F.col("depth") == F.col("turns")) & (F.col("n_children") == 0) & own)
    counted = shared.join(nodes.drop("p1", "p2"), NODE).select(
        "conv_id", *NODE, F.when(own, (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0).alias("saved_tokens"),
        F.coalesce(ends_here, F.lit(False)).cast("long").alias("n_leaves"))
    handed = running(counted, "conv_id", "depth", ["saved_tokens", "n_leaves"], F.sum, lambda a, b: a + b, backwards=True)
    sums = handed.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    ends = _digests_of_ends(shared.where("depth = turns"))

    firsts = nodes.select("d1", "d2", "depth", F.col("first").alias("parent_conv_id"))
    up = [F.col("d1").alias("p1"), F.col("d2").alias("p2"), (F.col("depth") + 1).alias("depth"), "parent_conv_id"]
    above = firsts.select(*up)
    none = F.lit(sha256().hexdigest())
    grouped = nodes.join(sums, NODE).join(ends, NODE, "left").join(above, ["p1", "p2", "depth"], "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
    first_parents = heads.join(above, ["p1", "p2", "depth"]).select("conv_id", "depth", "parent_conv_id")
    last = F.col("depth") == F.col("turns")
    one = F.lit(1).cast("long")
    tails = known.where(alone).join(first_parents, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(last, zero).otherwise(one).alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(none).alias("ends_sha256"))
    return grouped.unionByName(tails)
