"""Removing passages that occurred before, found in the suffix order of all texts.

Equal byte strings of a minimum length are found by building suffix orders
column by column: all strings of a collection are extended by one symbol a
round, from their ends to their starts, and the round updates the order of the
suffixes, their preceding symbols and the common prefixes of neighbours.

So that the collections are small and equal strings always meet, every string
of the minimum length belongs to its *anchor*: the short gram in it with the
smallest hash. Neighbouring strings mostly share an anchor and travel as one
piece of text; all pieces around equal anchors form one collection. They are
aligned on the anchor, so equal strings start in the same column and only
suffixes of one column need an order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.llm.common import slices

GRAM = 16
# Longest strings for which a piece fits a row of byte-wide common prefixes.
MAX_LENGTH = 128
# Texts are read in parts of this many bytes, and collections built from about this many pieces.
PART_BYTES = 1 << 17
BLOCK_PIECES = 1 << 15
# Pieces around one anchor that meet in one task; more are dealt over several.
GROUP_PIECES = 1 << 16

_symbols = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_HIGH = np.uint64(0xFFFFFFFF << 32)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every position."""
    hashes, size, factor = _symbols[text], 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def _pack(start: np.ndarray, windows: np.ndarray, before: np.ndarray, echo: np.ndarray) -> np.ndarray:
    """A piece's place as one number, to keep the many rows of pieces short."""
    return echo << 45 | start << 14 | windows << 7 | before


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``start``, ``windows``, ``before`` and ``echo`` of packed places."""
    return place >> 14 & 0x7FFFFFFF, place >> 7 & 127, place & 127, place >> 45


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts in parts of about ``PART_BYTES``: the bytes, and each text's number,
    start in the part and position in its text. Parts of one text overlap, so that
    each string of ``length`` bytes lies in exactly one."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PART_BYTES):
            piece = text[at: at + PART_BYTES + length - 1]
            held.append((number, at, piece))
            size += len(piece)
            if size >= PART_BYTES:
                yield _part(held)
                held, size = [], 0
    if held:
        yield _part(held)


def _part(held: list[tuple[int, int, bytes]]):
    numbers, positions, pieces = zip(*held)
    ends = np.cumsum([len(p) for p in pieces])
    return np.frombuffer(b"".join(pieces), np.uint8), np.array(numbers), np.append(0, ends), np.array(positions)


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, anchor and place of all pieces: the strings of ``length`` bytes of
    all texts, neighbours of one anchor together.

    ``windows`` strings start from ``start`` on, ``before`` bytes ahead of the
    anchor. Text that repeats itself at once (runs of one character, rulers)
    would give a piece for every period: pieces equal to the one just before are
    only counted, by the strings in them, as its ``echo``.
    """
    span = length - GRAM + 1
    for data, numbers, bounds, positions in _parts(texts, length):
        hashes = _gram_hashes(data)
        least = hashes & _HIGH | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: len(hashes) - span + 1], least[span - size:])
        owner = np.repeat(np.arange(len(numbers)), np.diff(bounds))[: len(least)]
        inside = np.flatnonzero(np.arange(len(least)) + length <= bounds[owner + 1])
        least, owner = least[inside], owner[inside]
        new = np.ones(len(inside), bool)
        new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        start, owner = inside[first], owner[first]
        windows = np.diff(np.append(first, len(inside)))
        anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        names = (hashes[anchor] >> np.uint64(16)).view(np.int64)
        echo = np.zeros(len(first), np.int64)
        alike = 1 + np.flatnonzero((names[1:] == names[:-1]) & (owner[1:] == owner[:-1]) & (windows[1:] == windows[:-1]))
        keep, source = np.ones(len(first), bool), -1
        raw = data.tobytes() if len(alike) else b""
        for k in alike.tolist():
            a, b, n = start[k - 1], start[k], windows[k] + length - 1
            if raw[a: a + n] == raw[b: b + n]:
                source = k - 1 if keep[k - 1] else source
                echo[source] += windows[k]
                keep[k] = False
        place = _pack(start - bounds[owner] + positions[owner], windows, anchor - start, echo)
        yield numbers[owner][keep], names[keep], place[keep]


def _column_matrix(data: np.ndarray, bounds: np.ndarray, indent: np.ndarray, columns: int) -> np.ndarray:
    """One row per column of the pieces, each indented so that the anchors line up.
    Cells outside a piece hold a byte that UTF-8 never uses."""
    sizes = np.diff(bounds)
    rows = np.full((len(sizes), columns), 255, np.uint8)
    shift = np.arange(len(sizes)) * columns + indent - bounds[:-1]
    rows.reshape(-1)[np.repeat(shift, sizes) + np.arange(bounds[0], bounds[-1])] = data[bounds[0]: bounds[-1]]
    return np.ascontiguousarray(rows.T)


def repeated_windows(data: np.ndarray, bounds: np.ndarray, before: np.ndarray, length: int) -> np.ndarray:
    """For every piece (row) and column, whether an earlier piece has the same string
    of ``length`` bytes from this column on.

    ``bounds`` delimits the pieces in ``data``, ``before`` says how many bytes lie
    ahead of a piece's anchor. Each round inserts one symbol per piece. Sorting
    the suffixes by it, ties in their former order, gives the new suffix order;
    the common prefix of new neighbours is one more than the least common prefix
    between their former places.
    """
    span, count = length - GRAM + 1, len(before)
    indent = span - 1 - before
    final = indent + np.diff(bounds) - length
    symbols = _column_matrix(data, bounds, indent, span - 1 + length)
    order, common = np.arange(count), np.zeros(count, np.uint8)
    levels = np.zeros((count.bit_length(), count), np.uint8)
    repeated = np.zeros((span, count), bool)
    for column in range(len(symbols) - 1, -1, -1):
        inserted = symbols[column][order]
        former = np.argsort(inserted, kind="stable")
        order, inserted = order[former], inserted[former]
        # Least common prefixes over runs of 1, 2, 4, ... former places.
        low, high = former[:-1] + 1, former[1:]
        same = np.flatnonzero(inserted[1:] == inserted[:-1])
        low, high = low[same], high[same]
        level = np.frexp((high - low + 1).astype(np.float32))[1] - 1
        levels[0] = common
        for k in range(1, int(level.max(initial=0)) + 1):
            half = 1 << (k - 1)
            np.minimum(levels[k - 1, : count - half], levels[k - 1, half:], out=levels[k, : count - half])
        common = np.zeros(count, np.uint8)
        common[same + 1] = 1 + np.minimum(levels[level, low], levels[level, high + 1 - (1 << level)])
        if column < span and (common >= length).any():
            runs = np.flatnonzero(common < length)
            whole = (indent[order] <= column) & (column <= final[order])
            earliest = np.minimum.reduceat(np.where(whole, order, count), runs)
            later = whole & (order != np.repeat(earliest, np.diff(np.append(runs, count))))
            repeated[column, order[later]] = True
    return repeated.T


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column plus one of every run of set flags."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1]


FOUND = "doc_id long, version int, start long, stop long, d1 long, d2 long"


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the bounds of its values."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), bounds.astype(np.int64)


def _group_ends(table: pa.Table) -> np.ndarray:
    """The rows after which another anchor or part of one begins."""
    data, bounds = _texts(table.column("piece").combine_chunks())
    anchor = bounds[:-1] + (table.column("place").to_numpy() & 127)
    grams = data[anchor[:, None] + np.arange(GRAM)]
    part = table.column("part").to_numpy()
    return np.flatnonzero((grams[1:] != grams[:-1]).any(axis=1) | (part[1:] != part[:-1]))


def _find_repeats(length: int):
    """Rows of pieces, sorted by anchor and part, to the spans that occurred before.

    Pieces of an anchor that is dealt over several tasks (``part`` above 0) also
    give the strings first seen here, as digests to be compared between the tasks.
    """
    span = length - GRAM + 1

    def spans(block: pa.Table) -> pa.RecordBatch:
        # By place, so that the first of equal strings is the earliest; repeated rows gave a piece twice.
        places = [block.column(n).to_numpy() for n in ("place", "version", "doc_id")]
        start = _unpack(places[0])[0]
        order = np.lexsort([start, *places[1:]])
        new = np.logical_or.reduce([np.diff(p[order].astype(np.int64), prepend=-1) != 0 for p in (start, *places[1:])])
        new[0] = True
        block = block.take(pa.array(order[new]))
        doc_id, version, place, part = (block.column(n).to_numpy() for n in ("doc_id", "version", "place", "part"))
        start, _, before, echo = _unpack(place)
        pieces = block.column("piece").combine_chunks()
        data, bounds = _texts(pieces)
        repeated = repeated_windows(data, bounds, before, length)
        row, first, last = _runs(repeated)
        origin = start - (span - 1 - before)
        echoes = np.flatnonzero(echo)
        after = start[echoes] + np.diff(bounds)[echoes] - length + 1
        owner = np.append(row, echoes)
        begin = np.append(origin[row] + first, after)
        stop = np.append(origin[row] + last - 1, after + echo[echoes] - 1) + length
        seen = []
        for piece in np.flatnonzero(part).tolist():
            text, indent = pieces[piece].as_py(), span - 1 - before[piece]
            for k in np.flatnonzero(~repeated[piece, indent: indent + len(text) - length + 1]).tolist():
                digest = np.frombuffer(blake2b(text[k: k + length], digest_size=16).digest(), np.int64)
                seen.append((piece, start[piece] + k, *digest.tolist()))
        late = np.array(seen, np.int64).reshape(-1, 4)
        owner = np.append(owner, late[:, 0])
        # Spans known to be repeated are told by a negative start; their digests only spread them.
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id[owner]), pa.array(version[owner]), pa.array(np.append(-1 - begin, late[:, 1])),
             pa.array(np.append(stop, late[:, 1] + length)), pa.array(np.append(stop, late[:, 2])),
             pa.array(np.append(doc_id[owner[: len(stop)]], late[:, 3]))],
            ["doc_id", "version", "start", "stop", "d1", "d2"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size < BLOCK_PIECES:
                continue
            table = pa.Table.from_batches(held)
            # The last group may go on in the next batch.
            ends = _group_ends(table)
            if len(ends):
                cut = int(ends[-1]) + 1
                yield spans(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size -= cut
        if size:
            yield spans(pa.Table.from_batches(held))

    return run


_codec = pa.Codec("zstd", 3)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents with their text compressed, as it is shuffled whole."""
    for batch in slices(batches, 1024):
        texts = batch.column(2).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([_codec.compress(t, asbytes=True) for t in texts], pa.binary())],
            ["doc_id", "version", "n_bytes", "text"])


def _plain(sizes: pa.Array, texts: pa.Array) -> list[bytes]:
    return [_codec.decompress(t, n, asbytes=True) for n, t in zip(sizes.to_pylist(), texts.to_pylist())]


def _text_pieces(length: int):
    """Rows of documents to their pieces, without the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for owner, anchor, place in _pieces(batch.column(2).to_pylist(), length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner]), pa.array(versions[owner]), pa.array(anchor), pa.array(place)],
                    ["doc_id", "version", "anchor", "place"])

    return run


def _cut_pieces(length: int):
    """Rows of documents with their shared pieces to the pieces' text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            places = batch.column(4).flatten()
            sizes = batch.column(4).value_lengths()
            owner = np.repeat(np.arange(batch.num_rows), sizes.to_numpy())
            held = batch.filter(pc.greater(sizes, 0))
            texts = dict(zip(np.flatnonzero(sizes.to_numpy()).tolist(), _plain(held.column(2), held.column(3))))
            start, windows, _, _ = _unpack(places.field("place").to_numpy())
            cut = [texts[o][s: e] for o, s, e in zip(owner.tolist(), start.tolist(), (start + windows + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)),
                 places.field("place"), places.field("part"), pa.array(cut, pa.binary())],
                ["doc_id", "version", "place", "part", "piece"])

    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents with their repeated spans to what remains."""
    for batch in slices(batches, 1024):
        texts, spans = _plain(batch.column(1), batch.column(2)), batch.column(3)
        kept, removed, runs = [], [], []
        for text, found in zip(texts, spans):
            rest, end, count = [], 0, 0
            if found.is_valid:
                start, stop = (found.values.field(n).to_numpy() for n in ("start", "stop"))
                order = np.argsort(start, kind="stable")
                for a, b in zip(start[order].tolist(), stop[order].tolist()):
                    if a > end or not count:
                        rest.append(text[end:a])
                        count += 1
                    end = max(end, b)
            rest.append(text[end:])
            kept.append(b"".join(rest))
            removed.append(len(text) - len(kept[-1]))
            runs.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(documents: DataFrame, length: int = 100, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the UTF-8 bytes that remain, as binary since a cut may part a character.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller doc_id, or earlier in its own, where
    both may overlap. Strings are judged on the text given, not on what is left,
    and never cross documents. ``n_spans`` counts the gaps. A null text is empty.
    Rows that repeat doc_id and text count once and each get the result; rows
    that repeat a doc_id with other text are ordered by a hash of it. Rows
    without a doc_id keep their text and count for no other.

    ``length`` is at most ``MAX_LENGTH``.

    Text moves only for anchors that occur twice or more. The pieces of one
    anchor are dealt over several tasks, by document, if they exceed
    ``group_pieces``; each string's first finds of these tasks, at most one per
    task, are then compared by digest.
    """
    if not GRAM < length <= MAX_LENGTH:
        raise ValueError(f"length must be above {GRAM} and at most {MAX_LENGTH}")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("version"), text.alias("text"))
    held = rows.mapInArrow(_compressed, "doc_id long, version int, n_bytes long, text binary")
    key = ["doc_id", "version"]
    pieces = rows.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)).mapInArrow(
        _text_pieces(length), "doc_id long, version int, anchor long, place long")
    echoes = F.col("place") >= 1 << 45
    counts = pieces.groupBy("anchor").agg(F.sum(F.when(echoes, 2).otherwise(1)).alias("count")).where("count > 1")
    parts = F.ceil(F.col("count") / group_pieces)
    part = F.when(parts > 1, 1 + F.pmod(F.xxhash64(*key), parts)).otherwise(0).cast("int")
    places = pieces.join(counts, "anchor").groupBy(*key).agg(
        F.collect_set(F.struct("place", part.alias("part"))).alias("places"))
    cut = held.join(places, key, "left").select(
        *key, "n_bytes", "text", F.coalesce("places", F.array().cast(places.schema["places"].dataType)).alias("places")).mapInArrow(
        _cut_pieces(length), "doc_id long, version int, place long, part int, piece binary")
    anchor = F.substring("piece", F.col("place").bitwiseAND(127).cast("int") + 1, F.lit(GRAM))
    found = cut.repartition(anchor, "part").sortWithinPartitions(anchor, "part").mapInArrow(_find_repeats(length), FOUND)
    # Of equal strings first seen by several tasks, the earliest stays.
    earlier = Window.partitionBy("d1", "d2").orderBy(*key, "start")
    start = F.when(F.col("start") < 0, -1 - F.col("start")).otherwise(F.col("start"))
    spans = found.withColumn("turn", F.row_number().over(earlier)).where("start < 0 or turn > 1").groupBy(*key).agg(
        F.collect_list(F.struct(start.alias("start"), "stop")).alias("spans"))
    return held.join(spans, key, "left").select("doc_id", "n_bytes", "text", "spans").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
