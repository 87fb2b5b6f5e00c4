"""Finding licence notices in documents by fingerprints and alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bonusgrid.llm.common import binary_values, plain_words

GRAM_WORDS = 3
WINDOW = 3
BAND = 8
LONG_WORDS = 400

FOUND = "array<struct<license: string, coverage: double, start: long, end: long>>"
_word = re.compile(r"[^\x20\x09-\x0D!-/:-@\[-`{-~]+")


def align(template: Sequence[int], text: Sequence[int], band: int = BAND) -> tuple[int, int, int]:
    """Aligns a template with a text that starts ``band`` words before its expected
    place. Returns the matched words and the first and last matched text position
    (-1 if none).

    A match earns 1 and a skipped or replaced word costs a quarter, so scattered
    single words don't stretch a match. Only places within the band around the
    diagonal are filled, so time and memory grow with the template, not its square.
    """
    width = 2 * band + 1
    nothing = (0.0, 0, -1, -1)
    before, best = [nothing] * width, nothing
    for i, word in enumerate(template):
        row = []
        for d in range(width):
            j = i + d
            score, matched, first, last = before[d]
            if j < len(text) and text[j] == word:
                cell = (score + 1, matched + 1, j if first < 0 else first, j)
            else:
                cell = (score - 0.25, matched, first, last)
            if d + 1 < width and before[d + 1][0] - 0.25 > cell[0]:
                cell = (before[d + 1][0] - 0.25, *before[d + 1][1:])
            if row and row[-1][0] - 0.25 > cell[0]:
                cell = (row[-1][0] - 0.25, *row[-1][1:])
            row.append(cell if cell[0] > 0 else nothing)
            best = max(best, row[-1])
        before = row
    return best[1:]


def chain(template: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """As ``align``, for long templates: the longest chain of word triples in the same
    order, so that whole paragraphs may be put in or left out. ``template`` and
    ``text`` are codes of triples."""
    places = defaultdict(list)
    for at, code in enumerate(template.tolist()):
        places[code].append(at)
    ends, last, links = [], [], []
    for j, code in enumerate(text.tolist()):
        for i in reversed(places.get(code, ())):
            k = bisect_left(ends, i)
            ends[k:k + 1], last[k:k + 1] = [i], [len(links)]
            links.append((i, j, last[k - 1] if k else -1))
    path, at = [], last[-1] if last else -1
    while at >= 0:
        path.append(links[at][:2])
        at = links[at][2]
    best, score, matched, first, before = (0.0, 0, -1, -1), 0.0, 0, -1, (-GRAM_WORDS, -GRAM_WORDS)
    for i, j in reversed(path):
        gap = max(i - before[0], j - before[1]) - GRAM_WORDS
        if first < 0 or score - 0.25 * max(gap, 0) <= 0:
            score, matched, first, new = 0.0, 0, j, GRAM_WORDS
        else:
            new = min(i - before[0], j - before[1], GRAM_WORDS)
            score -= 0.25 * max(gap, 0)
        score, matched, before = score + new, matched + new, (i, j)
        best = max(best, (score, matched, first, j + GRAM_WORDS - 1))
    return best[1:]


def _holds(ids: list[int], phrase: list[int]) -> bool:
    return any(ids[k: k + len(phrase)] == phrase for k, word in enumerate(ids) if word == phrase[0])


class NoticeIndex:
    """Winnowed fingerprints of notices, by word triples.

    Of every ``WINDOW`` neighbouring triples the one with the smallest hash is
    kept, so any five words in a row shared with a text share a fingerprint.
    Words of a notice in double square brackets must be in a text as they are.
    """

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.vocabulary: dict[bytes, int] = {}
        self.notices, self.phrases, self.places = [], [], defaultdict(list)
        for name, text in notices:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in plain_words(text.encode())]
            if len(ids) < GRAM_WORDS:
                continue
            codes = self.codes(np.array(ids, np.int64))
            order = (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).tolist()
            kept = {min(range(s, min(s + WINDOW, len(order))), key=order.__getitem__)
                    for s in range(max(1, len(order) - WINDOW + 1))}
            for at in sorted(kept):
                self.places[int(codes[at])].append((len(self.notices), at))
            telling = [[self.vocabulary[w] for w in plain_words(phrase.encode())]
                       for phrase in re.findall(r"(?s)\[\[(.*?)\]\]", text)]
            self.phrases.append([np.array(phrase, np.int64).tobytes() for phrase in telling])
            self.notices.append((name, ids, telling, codes, np.unique(ids, return_counts=True)))
        self.keys = np.array(sorted(self.places), np.int64)

    @staticmethod
    def codes(ids: np.ndarray) -> np.ndarray:
        """A number for every word triple; -1 if a word is in no notice."""
        a, b, c = ids[:-2], ids[1:-1], ids[2:]
        return np.where((a >= 0) & (b >= 0) & (c >= 0), a << 40 | b << 20 | c, -1)

    def find(self, text: bytes, coverage: float) -> list[tuple[str, float, int, int]]:
        """Notices of which the text holds at least ``coverage``, with the span of
        characters. Of overlapping finds the one with most matched words stays."""
        tokens = plain_words(text)
        if len(tokens) < GRAM_WORDS:
            return []
        ids = np.fromiter(map(self.vocabulary.get, tokens, repeat(-1)), np.int64, len(tokens))
        codes = self.codes(ids)
        likely = np.flatnonzero(codes >= 0)
        if not len(self.keys):
            return []
        nearest = self.keys[np.searchsorted(self.keys, codes[likely]).clip(max=len(self.keys) - 1)]
        hits = likely[nearest == codes[likely]].tolist()
        if not hits:
            return []
        tried, found, raw = {}, [], ids.tobytes()
        present = cache(lambda phrase: phrase in raw)
        # Most texts lack a notice's telling words, which rules it out before any alignment.
        possible = cache(lambda notice: len(tokens) >= coverage * len(self.notices[notice][1]) and all(
            map(present, self.phrases[notice])))
        starts = sorted({(notice, hit - at) for hit in hits for notice, at in self.places[int(codes[hit])]
                         if possible(notice)})
        for notice, start in starts:
            name, template, telling, triples, (words, counts) = self.notices[notice]
            long = len(template) > LONG_WORDS
            # Narrow enough to tell neighbouring short notices apart.
            band = len(template) // 4 if long else min(BAND, len(template) // 4)
            if notice in tried and start - tried[notice] <= band // 2:
                continue
            tried[notice] = start
            low = start - band
            inside = ids[max(0, low): max(0, start + len(template) + band)]
            around = inside.tolist()
            if not all(_holds(around, phrase) for phrase in telling):
                continue
            if long:
                # No order of words can match more than both texts have of each.
                held = np.bincount(inside[inside >= 0], minlength=len(self.vocabulary))[words]
                if np.minimum(held, counts).sum() < coverage * len(template):
                    continue
                low = max(0, low)
                matched, first, last = chain(triples, self.codes(inside))
            else:
                matched, first, last = align(template, [-1] * max(0, -low) + around, band)
            if matched >= coverage * len(template) and all(
                    _holds(ids[low + first: low + last + 1].tolist(), phrase) for phrase in telling):
                found.append((matched, name, matched / len(template), low + first, low + last))
        kept: list[tuple] = []
        for match in sorted(found, key=lambda m: (-m[0], -m[2], m[3], m[1])):
            if all(match[4] < k[3] or match[3] > k[4] for k in kept):
                kept.append(match)
        if not kept:
            return []
        spans = [m.span() for m in _word.finditer(text.decode("utf-8", "replace"))]
        return [(name, share, spans[first][0], spans[last][1])
                for _, name, share, first, last in sorted(kept, key=lambda m: m[3])]


def license_notices(spark: SparkSession, notices: Sequence[tuple[str, str]],
                    coverage: float = 0.8) -> Callable[[Column], Column]:
    """A column function from a text to the licence notices in it.

    ``notices`` are (name, text) pairs. Each find has the notice's name, the share
    of its words matched in order (its telling words all of them), and the ``start`` and ``end`` character of the
    matched passage. Case and punctuation don't matter. Whole texts are read; a
    null or empty text gives an empty array.
    """
    shared = spark.sparkContext.broadcast(NoticeIndex(notices))
    names = ["license", "coverage", "start", "end"]
    kind = pa.list_(pa.struct(list(zip(names, [pa.string(), pa.float64(), pa.int64(), pa.int64()]))))

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(names, m)) for m in shared.value.find(t, coverage)]
                            for t in binary_values(texts)], kind)

    return lambda text: scan(text.cast("binary"))
