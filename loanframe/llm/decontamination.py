"""Finding benchmark passages in documents, exact or with a few edits.

A window is any part of a fixed length of a benchmark text. A copy of a window with at most ``k``
edits keeps at least ``length + 1 - q * (k + 1)`` of its character q-grams, on nearby diagonals
(document position minus benchmark position). Documents are scanned once for the q-grams of all
benchmark texts; where enough of them meet in a band of diagonals, every window that may hold
them is aligned inside that band. Nothing within the edit budget is missed.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.llm.text_rows import documents, map_texts, spare_name

Q = 12  # characters of a q-gram
WINDOW = 100
MAX_EDIT_SHARE = 0.06
# Benchmark characters whose index is broadcast at once (about 60 bytes of index each); more are taken in further blocks.
BLOCK_CHARS = 2_000_000


def _letter(code: int) -> int:
    """One byte for a letter, digit or mark, whatever its case; a blank for anything else."""
    char = chr(code)
    if not (char.isalnum() or unicodedata.category(char)[0] == "M"):
        return 32
    code = ord(char.lower()[0])
    return code if code < 128 else 128 + code % 128


_KEEP = np.array([_letter(code) for code in range(1 << 16)], np.uint8)
_ASCII = _KEEP[:256].tobytes()
_BITS, _MIX, _WORD_MIX = 21, np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def plain(text: str) -> bytes:
    """Lower-case letters and digits with single spaces between words, one byte each; others than a-z share 128 values."""
    if text.isascii():
        return b" ".join(text.encode().translate(_ASCII).split())
    code = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return b" ".join(np.where(code < len(_KEEP), _KEEP[np.minimum(code, len(_KEEP) - 1)], 128 + code % 128).astype(np.uint8).tobytes().split())


def edit_budget(length: int) -> int:
    """Edits allowed in a window: a share of its length, as far as a shared q-gram stays certain."""
    return max(0, min(int(length * MAX_EDIT_SHARE), length // Q - 1))


def _grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position, from the two overlapping 8-byte words that hold it."""
    words = np.empty(max(0, len(data) - 7), np.uint64)
    for o in range(min(8, len(words))):
        part = words[o::8]
        part[:] = np.frombuffer(data, "<u8", count=len(part), offset=o)
    return words[: max(0, len(data) - Q + 1)] * _WORD_MIX + words[Q - 8 :]


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX >> np.uint64(64 - _BITS)).astype(np.int64)


def _crowded(at: np.ndarray, least: int, span: int) -> np.ndarray:
    """Which of the sorted positions belong to ``least`` successive ones within ``span``."""
    if len(at) < least:
        return np.zeros(len(at), bool)
    begins = np.flatnonzero(at[least - 1 :] - at[: len(at) - least + 1] <= span)
    edge = np.zeros(len(at) + 1, np.int64)
    edge[begins] += 1
    np.subtract.at(edge, begins + least, 1)
    return np.cumsum(edge[:-1]) > 0


def band_edits(text: bytes, data: bytes, low: int, high: int, starts: np.ndarray | None = None, length: int | None = None) -> int:
    """Fewest edits between a window of ``text`` and a part of ``data``, over alignments on diagonals low to high.

    Windows of ``length`` begin at ``starts``; by default all of ``text`` is the only one.
    """
    starts, length = np.zeros(1, np.int64) if starts is None else starts, len(text) if length is None else length
    first = int(starts.min()) + low
    part = np.full(int(starts.max()) + high + length - first, 256, np.int64)  # 256 equals no byte
    a, b = max(first, 0), min(first + len(part), len(data))
    if a < b:
        part[a - first : b - first] = np.frombuffer(data, np.uint8, b - a, a)
    pattern = np.frombuffer(text, np.uint8)
    step = np.arange(high - low + 1)
    at = (starts + low - first)[:, None] + step
    row = np.zeros(at.shape, np.int64)
    end = np.full((len(starts), 1), length + len(step))
    for i in range(length):
        row = np.minimum(row + (part[at + i] != pattern[starts + i][:, None]), np.hstack([row[:, 1:], end]) + 1)
        row = np.minimum.accumulate(row - step, axis=1) + step
    return int(row.min())


class WindowIndex:
    """The q-grams of benchmark texts, with every place where they occur."""

    def __init__(self, parts: list[tuple[int, bytes]]):
        self.items, self.texts = [p[0] for p in parts], [p[1] for p in parts]
        self.length = length = np.array([min(len(t), WINDOW) for t in self.texts])
        self.budget = np.array([edit_budget(n) for n in length.tolist()])
        self.least = length + 1 - Q * (self.budget + 1)
        self.span = length + self.budget - Q
        grams = [_grams(t) for t in self.texts]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << _BITS, bool)
        self.table[_slots(self.grams)] = True

    def candidates(self, data: bytes, starts: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """(benchmark text, band, text, window starts) with at least the q-grams that a copy within the budget keeps.

        ``data`` holds the texts that begin at ``starts``.
        """
        grams = _grams(data)
        at = np.flatnonzero(self.table[_slots(grams)])
        which = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[which] == grams[at]
        at, which = at[real], which[real]
        near = _crowded(at, int(self.least.min()), int(self.span.max()))
        at, which = at[near], which[near]
        n = self.count[which]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        entry = np.repeat(self.first[which], n) + nth
        owner, place, at = self.owner[entry], self.place[entry], np.repeat(at, n)
        # Bands are twice as wide as the budget and overlap by half, so diagonals of one copy share a band.
        band = (at - place) // (self.budget[owner] + 1)
        owner, band, at, place = np.tile(owner, 2), np.concatenate([band, band - 1]), np.tile(at, 2), np.tile(place, 2)
        order = np.lexsort((at, band, owner))
        owner, band, at, place = owner[order], band[order], at[order], place[order]
        text = np.searchsorted(starts, at, "right") - 1
        last = np.arange(len(at)) + self.least[owner] - 1
        inside = np.flatnonzero(last < len(at))
        last = last[inside]
        full = (owner[last] == owner[inside]) & (band[last] == band[inside]) & (text[last] == text[inside]) & (at[last] - at[inside] <= self.span[owner[inside]])
        inside, last = inside[full], last[full]
        if not len(inside):
            return
        owner, band, text = owner[inside], band[inside], text[inside]
        # Windows that hold the first and the last of these q-grams; places may differ by the band's width.
        low = np.maximum(place[last] + Q - self.length[owner] - 2 * self.budget[owner] - 1, 0)
        high = np.minimum(place[inside], np.array([len(self.texts[o]) for o in owner.tolist()]) - self.length[owner])
        new = np.flatnonzero((np.diff(owner) != 0) | (np.diff(band) != 0) | (np.diff(text) != 0)) + 1
        for a, b in zip([0, *new.tolist()], [*new.tolist(), len(owner)]):
            first = int(low[a:b].min())
            edge = np.zeros(max(int(high[a:b].max()), int(low[a:b].max())) - first + 2, np.int64)
            some = low[a:b] <= high[a:b]
            np.add.at(edge, low[a:b][some] - first, 1)
            np.subtract.at(edge, high[a:b][some] + 1 - first, 1)
            yield int(owner[a]), int(band[a]), int(text[a]), np.flatnonzero(np.cumsum(edge)) + first

    def matches(self, texts: list[bytes]) -> list[set[int]]:
        """Benchmark items found in each text."""
        found: list[set[int]] = [set() for _ in texts]
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        for o, band, i, begins in self.candidates(b"\0".join(texts), starts):  # no q-gram holds a zero byte, so none spans two texts
            k = int(self.budget[o])
            own = band * (k + 1) - int(starts[i])
            for at in range(0, len(begins), 64):
                if self.items[o] in found[i]:
                    break
                if band_edits(self.texts[o], texts[i], own - k, own + 3 * k + 1, begins[at : at + 64], int(self.length[o])) <= k:
                    found[i].add(self.items[o])
        return found


def benchmark_indexes(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[WindowIndex]]:
    """Indexes over successive blocks of the benchmark; long and short texts apart, as they need different counts."""
    block, size = [], 0

    def built():
        groups = [[p for p in block if (len(p[1]) >= 64) == long] for long in (True, False)]
        return [WindowIndex(g) for g in groups if g]

    for item, text in benchmark.select(item_col, text_col).where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull()).toLocalIterator():
        own = plain(text)
        if len(own) >= Q:
            block.append((item, own))
            size += len(own)
        if size >= block_chars:
            yield built()
            block, size = [], 0
    if block:
        yield built()


def with_leaks(
    df: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    into: str = "leaked_items", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``df`` with the sorted ids of the benchmark texts found in each row's text.

    A text counts as found if any 100 characters in a row of it (all of it, if shorter) occur
    with at most 6 % edited; case, punctuation and white space don't count. Benchmark
    texts of under twelve characters are too short to be found. Null and empty texts hold
    nothing; repeated rows are judged each on its own; without a benchmark all lists are empty.
    """
    keep = df.columns
    out = df.withColumn(into, F.array().cast("array<bigint>"))
    more = spare_name(out, "_more")
    for block in benchmark_indexes(benchmark, item_col, item_text_col, block_chars):
        shared = df.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared):
            def search(texts):
                data = [plain(t) for t in texts]
                each = [index.matches(data) for index in shared.value]
                return [[sorted(set().union(*found)) for found in zip(*each)]]

            return search

        out = map_texts(out, [*keep, into], text_col, {more: "longs"}, make)
        out = out.withColumn(into, F.array_sort(F.array_union(into, more))).drop(more)
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id) for every benchmark text found in a document."""
    found = with_leaks(documents(spark, data_dir).select("doc_id", "text"), documents(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaked_items").alias("item_id"))
