"""A hash tree over a dataset, and proofs that single rows belong to it.

Rows are the leaves of one tree per group, whose roots are the leaves of a last
tree. Nodes are lower-case hexadecimal SHA-256 digests of their children's,
concatenated. A parent keeps copies of its hash state from before each child,
so that a changed child is folded in from there: only its own digest and those
of the siblings to its right are hashed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusgrid.llm.common import stored
from bonusgrid.llm.ordering import numbered

# Levels of a tree that one task hashes at a time.
BLOCK_LEVELS = 12


def row_digest(columns: list[Column]) -> Column:
    """The leaf of a row: each value as its length in bytes, a colon and its text, null as ``-``."""
    def stated(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(stated, columns)).cast("binary"), 256)


class Parent:
    """A node over a run of children, with its hash states from before each of them."""

    def __init__(self, children: list[bytes]) -> None:
        state, self.states = sha256(), []
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.children, self.digest = children, state.hexdigest().encode()

    def replaced(self, slot: int, child: bytes) -> bytes:
        """The digest if the child at ``slot`` were another."""
        state = self.states[slot].copy()
        state.update(b"".join([child, *self.children[slot + 1:]]))
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1:])


def parents(nodes: list[bytes], fanout: int, levels: int) -> list[list[Parent]]:
    """The levels above consecutive nodes; a last run may be shorter, or a single node."""
    above = []
    for _ in range(levels):
        above.append([Parent(nodes[k: k + fanout]) for k in range(0, len(nodes), fanout)])
        nodes = [p.digest for p in above[-1]]
    return above


def _height(nodes: int, fanout: int, block_levels: int) -> int:
    """Levels above a block of a tree level with this many nodes."""
    height = 0
    while nodes > 1 and height < block_levels:
        nodes, height = -(-nodes // fanout), height + 1
    return height


def _digests(column: pa.ChunkedArray) -> list[bytes]:
    return [d.encode() for d in column.to_pylist()]


def _texts(digests: list[bytes]) -> list[str]:
    return [d.decode() for d in digests]


PATH = "array<struct<slot:int,run:array<string>>>"
NODE = ["tree", "position", "digest", "nodes"]


def _tree_levels(nodes: DataFrame, fanout: int, block_levels: int) -> list[DataFrame]:
    """The nodes of every ``block_levels``-th level, from the given ones to the roots.

    Levels have ``tree``, ``position``, ``digest`` and ``nodes``, the number of the
    tree's nodes on the level. Each has a small fraction of the one before.
    """
    width = fanout**block_levels

    def reduce(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        count = block.column("nodes")[0].as_py()
        above = parents(_digests(block.column("digest")), fanout, _height(count, fanout, block_levels))
        root = above[-1][0].digest.decode() if above else block.column("digest")[0].as_py()
        return pa.table({"tree": [block.column("tree")[0].as_py()], "position": [block.column("position")[0].as_py() // width],
                         "digest": [root], "nodes": [-(-count // width)]})

    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("nodes")).first()[0] or 1) > 1:
        levels.append(stored(
            levels[-1].select(*NODE).groupBy("tree", F.floor(F.col("position") / width).alias("block"))
            .applyInArrow(reduce, "tree string, position long, digest string, nodes long"), "nodes"))
    return levels


def _in_blocks(level: DataFrame, paths: DataFrame, width: int, handle, schema: str) -> DataFrame:
    """``handle`` applied to each block of a level, with the path from the block's root up."""
    return level.groupBy("tree", F.floor(F.col("position") / width).alias("block")).cogroup(
        paths.groupBy("tree", F.col("position").alias("block"))).applyInArrow(handle, schema)


def _paths(level: DataFrame, above: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """``tree``, ``position``, ``path`` and ``subroot`` of a level's nodes, from those of
    their blocks' roots. A path lists the runs that a node and its ancestors
    belong to, with their slots there."""

    def extend(block: pa.Table, roots: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = parents(_digests(block.column("digest")), fanout,
                       _height(block.column("nodes")[0].as_py(), fanout, block_levels))
        rest = roots.column("path")[0].as_py()
        paths = [[{"slot": k // fanout**n % fanout, "run": _texts(row[k // fanout**(n + 1)].children)}
                  for n, row in enumerate(tree)] + rest for k in range(block.num_rows)]
        return pa.table({"tree": block.column("tree"), "position": block.column("position"),
                         "path": pa.array(paths, roots.schema.field("path").type),
                         "subroot": pa.array(roots.column("subroot").to_pylist() * len(paths), pa.string())})

    return _in_blocks(level.select(*NODE), above, fanout**block_levels, extend, f"tree string, position long, path {PATH}, subroot string")


def verified_rows(documents: DataFrame, columns: list[str], tree: str, key: str, received: dict[str, Column] | None = None,
                  fanout: int = 2, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per document with its place in the dataset's hash tree, and whether the
    row as ``received`` fits there.

    ``columns`` make up a leaf. Each value of column ``tree`` has a tree of its
    leaves in the order of ``key`` (null first, ties by leaf); the trees' roots,
    null first, then in byte order, make the last tree. While a level has several
    nodes, every ``fanout`` consecutive ones have a parent; a tree of one leaf is
    that leaf. ``received`` replaces columns by the values to be checked.

    Returned are ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the
    digest of all siblings on the way to the root), ``folded_root`` (the root
    that the received row gives with them) and ``verified``. Repeated rows are
    leaves of their own; no rows give no result.

    A tree is hashed in blocks of ``fanout ** block_levels`` nodes, each a small
    group of its own, so that one tree may hold most of the rows.
    """
    def prove(block: pa.Table, roots: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = parents(_digests(block.column("digest")), fanout,
                       _height(block.column("nodes")[0].as_py(), fanout, block_levels))
        # The ancestors that all leaves of the block share, and what stands beside them.
        upper = [(Parent([c.encode() for c in step["run"]]), step["slot"]) for step in roots.column("path")[0].as_py()]
        beside = b"".join(parent.siblings(slot) for parent, slot in upper)
        proofs, folded = [], []
        for k, digest in enumerate(_digests(block.column("received"))):
            siblings = sha256()
            for n, row in enumerate(tree):
                parent, slot = row[k // fanout**(n + 1)], k // fanout**n % fanout
                digest = parent.replaced(slot, digest)
                siblings.update(parent.siblings(slot))
            for parent, slot in upper:
                digest = parent.replaced(slot, digest)
            siblings.update(beside)
            proofs.append(siblings.hexdigest())
            folded.append(digest.decode())
        return pa.table({
            key: block.column("key"), "leaf": block.column("digest"),
            "subroot": pa.array(roots.column("subroot").to_pylist() * len(proofs), pa.string()),
            "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    named = {c: F.col(c) for c in columns}
    rows = documents.select(
        F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        row_digest([*named.values()]).alias("digest"), row_digest([*(named | (received or {})).values()]).alias("received"))
    rows = numbered(stored(rows, "rows"), ["tree"], ["key", "digest"])
    sizes = stored(rows.groupBy("tree").agg(F.count("*").alias("nodes")), "sizes")
    leaves = stored(rows.join(sizes, "tree"), "leaves")
    levels = _tree_levels(leaves, fanout, block_levels)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = stored(numbered(subroots, ["tree"], ["name"]).withColumn("nodes", F.lit(levels[-1].count())), "subroots")
    last = _tree_levels(subroots, fanout, block_levels)
    above = last[-1].select("tree", "position", F.array().cast(PATH).alias("path"),
                            F.lit("").alias("subroot"))
    for level in reversed(last[:-1]):
        above = _paths(level, above, fanout, block_levels)
    above = subroots.join(above.select("position", "path"), "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"))
    for level in reversed(levels[1:-1]):
        above = _paths(level, above, fanout, block_levels)
    root = last[-1].first()
    kind = documents.schema[key].dataType.simpleString()
    proven = _in_blocks(leaves, above, fanout**block_levels, prove,
                        f"`{key}` {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(root.digest if root else None).cast("string")
    return proven.select(key, "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
