"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusgrid.llm.common import binary_values, slices

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long")
NAMES = [column.split()[0] for column in SCHEMA.split(", ")]
CACHED_WORDS = 800_000
PIECE_CHARS = 1 << 20
# Letters whose lower case, composition and class are the same in every Unicode version.
_simple = regex.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&*-/:;=?@\[-`{|}~]*)")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself
    if printable in Latin-1, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes.

    The vocabulary splits texts at white space first, so a text's ids are those
    of its words put together. Words recur, which makes a bounded table of
    words already seen many times faster than encoding every text anew. A full
    table keeps what it has: frequent words come early.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """Ids of letters or punctuation alone, which form one unit of the vocabulary."""
        found = self.pieces.get(piece)
        if found is None:
            units = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)) if piece else []
            found = struct.pack(f"<{len(units)}I", *[unit.id for unit in units])
            if len(self.pieces) < CACHED_WORDS:
                self.pieces[piece] = found
        return found

    def _word(self, word: str) -> bytes:
        simple = _simple.fullmatch(word)
        if simple:
            ids = self._piece(simple[1].lower()) + self._piece(simple[2])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) < CACHED_WORDS:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        seen, parts, start = self.words.get, [], 0
        while start < len(text):
            end = text.find(" ", start + PIECE_CHARS)
            end = len(text) if end < 0 else end
            words = text[start:end].replace("\n", " ").split(" ")
            parts.append(b"".join([seen(w) or self._word(w) for w in words if w]))
            start = end
        return b"".join(parts)


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The tokenizer of this Python process, kept from task to task."""
    return WordTokenizer(vocabulary)


class SlackPacker:
    """Packs leftover pieces into windows by minimum bin slack.

    Pieces wait by length. A window starts with the longest one; a subset-sum
    search over the lengths that wait, held as a bitset of reachable fills,
    then picks the pieces that come closest to the capacity, and the counts per
    length are traced back through the bitsets. The search stops as soon as an
    exact fill is reachable.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: dict[int, list] = {}
        self.count = 0

    def add(self, length: int, piece) -> None:
        self.waiting.setdefault(length, []).append(piece)
        self.count += 1

    def window(self) -> list[tuple[int, object]]:
        """The pieces of the next window, as (length, piece); empty if none wait."""
        if not self.count:
            return []
        lengths = sorted(self.waiting, reverse=True)
        room = self.capacity - lengths[0]
        chosen = [lengths[0]]
        reach, steps, within = 1, [], (1 << (room + 1)) - 1
        for length in lengths:
            free = len(self.waiting[length]) - (length == lengths[0])
            free = min(free, room // length)
            taken = 1
            while free > 0 and not reach >> room & 1:
                # Counts in powers of two make every count up to ``free`` reachable.
                taken = min(taken, free)
                steps.append((length, taken, reach))
                reach = (reach | reach << length * taken) & within
                free -= taken
                taken *= 2
            if reach >> room & 1:
                break
        fill = reach.bit_length() - 1
        for length, taken, before in reversed(steps):
            if not before >> fill & 1:
                chosen += [length] * taken
                fill -= length * taken
        out = []
        for length in chosen:
            out.append((length, self.waiting[length].pop()))
            if not self.waiting[length]:
                del self.waiting[length]
        self.count -= len(out)
        return out


    def full_window(self) -> list[tuple[int, tuple]]:
        """As :meth:`window`, with any slack filled by the start of another piece."""
        pieces = self.window()
        slack = self.capacity - sum(length for length, _ in pieces)
        while slack and self.count:
            length = max(self.waiting)
            piece = self.waiting[length].pop()
            if not self.waiting[length]:
                del self.waiting[length]
            self.count -= 1
            if length > slack:
                head, tail = cut(piece, slack)
                self.add(length - slack, tail)
                length, piece = slack, head
            pieces.append((length, piece))
            slack -= length
        return pieces


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
                   waiting_pieces: int = 2_000) -> DataFrame:
    """Tokenises every whole text, ends it with ``end_id`` and packs all ids into
    sequences of at most ``capacity``.

    One row per piece: the document's ids from ``start`` on, ``length`` of them,
    lie at ``offset`` of sequence ``sequence_id``. ``ids_crc32`` is the checksum
    of the ids as little-endian 32-bit numbers, ``doc_tokens`` the document's
    number of ids and ``sequence_length`` how much of the sequence is filled.

    A document fills whole sequences first. What is left of it waits with up to
    ``waiting_pieces`` others of its task for a window by minimum bin slack.
    Slack that no choice of pieces avoids (many copies of one length, say) is
    filled by cutting one more piece. The last window of a task is cut into
    lengths of powers of two, which need no padding. Every task packs what it
    reads, so nothing is shuffled and a lost task is repeated alone. A null or
    empty text is the end id alone. Rows with the same or no doc_id are packed
    like any other.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(vocabulary.value), SlackPacker(capacity)
        next_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(pieces: list[tuple[int, tuple]]) -> None:
            nonlocal next_id
            offset, total = 0, sum(length for length, _ in pieces)
            for length, (doc_id, start, ids, tokens) in pieces:
                rows.append((doc_id, start, length, zlib.crc32(ids), tokens, next_id, offset, total))
                offset += length
            next_id += 1

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[]] * 8
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], NAMES)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), binary_values(batch.column(1))):
                ids = tokenizer.encode(text.decode("utf-8", "replace")) + end
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    part = ids[4 * start: 4 * (start + capacity)]
                    piece = (doc_id, start, part, tokens)
                    if len(part) == 4 * capacity:
                        place([(capacity, piece)])
                    else:
                        packer.add(len(part) // 4, piece)
            while packer.count > waiting_pieces:
                place(packer.full_window())
            yield flushed()
        while packer.count:
            for pieces in cut_to_powers(packer.full_window(), capacity):
                place(pieces)
        yield flushed()

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    return source.mapInArrow(pack, SCHEMA)


def cut(piece: tuple, length: int) -> tuple[tuple, tuple]:
    """A piece (doc_id, start, ids, doc_tokens) cut after ``length`` ids."""
    doc_id, start, ids, tokens = piece
    return (doc_id, start, ids[: 4 * length], tokens), (doc_id, start + length, ids[4 * length:], tokens)


def cut_to_powers(pieces: list[tuple[int, tuple]], capacity: int) -> Iterator[list[tuple[int, tuple]]]:
    """The pieces of one window, cut into windows of ever smaller powers of two
    unless they fill ``capacity``."""
    left = sum(length for length, _ in pieces)
    pieces = pieces[::-1]
    while left:
        room = size = capacity if left == capacity else 1 << (left.bit_length() - 1)
        window = []
        while room:
            length, piece = pieces.pop()
            if length > room:
                piece, rest = cut(piece, room)
                pieces.append((length - room, rest))
                length = room
            window.append((length, piece))
            room -= length
        yield window
        left -= size
