"""Finding test questions inside training documents, by Wu and Manber's search for many strings at once.

A test string is a window of ten consecutive words of a benchmark item (or a
whole item that has fewer). Documents are searched for all strings together:

* A *shift table* says for a pair of words how far the search may jump,
  because no string can end before. Most pairs occur in no string, so most
  words of a document are never looked at.
* Where a jump of zero says that a string may end, its last words choose the
  *bucket* of strings that end alike.
* Each string of the bucket is compared with the text itself, so hash
  collisions never count as occurrences.

Texts are cut into stretches that are searched side by side, one numpy step
for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.texts import by_bytes, ids_and_texts, read_documents
from opsight.session import run_dir, table_path

WINDOW = 10  # words of a test string
PART_BYTES = 16 << 20  # benchmark text searched for in one pass
_SUFFIX = 4  # words that choose a bucket
_STRETCH = 256  # words searched in a row
_PIECE = 1 << 20  # bytes hashed at once
_PAIRS = 1 << 18  # occurrences compared at once

# Words are runs of ASCII digits, ASCII letters (lower-cased) and everything beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_WORD[_first : _last + 1] = True
_VALUE = np.where(_IN_WORD, _LOWER.astype(np.uint64) + np.uint64(1), np.uint64(0))

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


@dataclass
class Words:
    """The words of several texts: where they lie in ``data``, their text's number and a hash of each."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
        whole = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(whole or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = _IN_WORD[data]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        lengths = np.flatnonzero(last) + 1 - starts
        rows = np.searchsorted(offsets, starts, side="right") - 1
        return cls(data, offsets, starts, lengths, rows, _hash_words(data, starts, lengths))

    def letters(self, words: np.ndarray) -> np.ndarray:
        """The lower-cased bytes of ``words``, one after another."""
        lengths = self.lengths[words]
        ends = np.cumsum(lengths)
        return _LOWER[self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[words] - ends + lengths, lengths)]]


def _hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + _PIECE)))
        origin, stop = starts[at], starts[end - 1] + lengths[end - 1]
        room = int(max(2 * _PIECE, stop - origin))
        places = starts[at:end] - origin
        found = np.add.reduceat(_VALUE[data[origin:stop]] * _powers(_BASE, room)[: stop - origin], places)
        found *= _powers(_BACK, room)[places]  # as if every word stood at the start
        hashes[at:end] = (found ^ (found >> np.uint64(31))) * _MIX
        at = end
    return hashes


def _code(hashes: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """One number for the ``count`` words up to and with each of ``ends``."""
    code = hashes[ends]
    for back in range(1, count):
        code = (code ^ (code >> np.uint64(29))) * _MIX + hashes[ends - back]
    return code


def _equal(one: Words, here: np.ndarray, other: Words, there: np.ndarray, count: int) -> np.ndarray:
    """Whether the ``count`` words of ``one`` from each of ``here`` on are those of ``other`` from ``there`` on."""
    same, steps = np.zeros(len(here), bool), np.arange(count)
    for at in range(0, len(here), _PAIRS):
        mine, theirs = here[at : at + _PAIRS, None] + steps, there[at : at + _PAIRS, None] + steps
        alike = np.flatnonzero((one.lengths[mine] == other.lengths[theirs]).all(axis=1))
        if len(alike):
            mine, theirs = mine[alike], theirs[alike]
            sizes = one.lengths[mine].sum(axis=1)
            letters = one.letters(mine.ravel()) == other.letters(theirs.ravel())
            same[at + alike] = np.logical_and.reduceat(letters, np.cumsum(sizes) - sizes)
    return same


class _Strings:
    """Test strings of one length, with their shift table and buckets."""

    def __init__(self, words: Words, starts: np.ndarray, length: int):
        self.length, self.block, self.suffix = length, min(2, length), min(_SUFFIX, length)
        self._words = words
        codes = _code(words.hashes, starts + length - 1, self.suffix)
        order = np.argsort(codes, kind="stable")
        self.codes, self.starts = codes[order], starts[order]
        self._bits = np.uint64(64 - min(28, max(12, int(len(starts) * length).bit_length() + 2)))
        self.shift = np.full(1 << (64 - int(self._bits)), length - self.block + 1, np.uint8)
        for end in range(self.block - 1, length):  # nearer ends last, so that the smallest jump stays
            self.shift[self._slot(words.hashes, starts + end)] = length - 1 - end

    def _slot(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (_code(hashes, ends, self.block) * _MIX) >> self._bits

    def _ends(self, hashes: np.ndarray) -> np.ndarray:
        """Places where the shift table cannot rule out that a string ends."""
        at = np.arange(0, len(hashes), _STRETCH)
        stop = np.minimum(at + _STRETCH, len(hashes))
        at = np.maximum(at, self.length - 1)
        found = []
        while True:
            going = at < stop
            if not going.all():
                at, stop = at[going], stop[going]
            if not len(at):
                return np.concatenate(found) if found else np.zeros(0, np.int64)
            jump = self.shift[self._slot(hashes, at)]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)

    def find(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every occurrence in ``text``, and the first word of the string it equals."""
        ends = self._ends(text.hashes)
        ends = ends[text.rows[ends] == text.rows[ends - self.length + 1]]
        codes = _code(text.hashes, ends, self.suffix)
        low, high = np.searchsorted(self.codes, codes, side="left"), np.searchsorted(self.codes, codes, side="right")
        ends, low, high = ends[high > low], low[high > low], high[high > low]
        places, strings = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        total = np.cumsum(high - low)
        at = 0
        while at < len(ends):
            stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _PAIRS, side="right")))
            size = (high - low)[at:stop]
            bucket = np.repeat(low[at:stop] - np.cumsum(size) + size, size) + np.arange(size.sum())
            here, there = np.repeat(ends[at:stop] - self.length + 1, size), self.starts[bucket]
            same = _equal(text, here, self._words, there, self.length)
            places.append(here[same])
            strings.append(there[same])
            at = stop
        return np.concatenate(places), np.concatenate(strings)


class TestStrings:
    """All test strings of a set of benchmark items, ready to be searched for."""

    def __init__(self, items: list[str], texts: pa.Array, window: int = WINDOW):
        self._words = words = Words.of(texts)
        self._names = sorted(set(items))
        number = {name: i for i, name in enumerate(self._names)}
        item = np.array([number[i] for i in items], np.int64)
        count = np.bincount(words.rows, minlength=len(items))
        place = np.arange(len(words.starts)) - np.repeat(np.cumsum(count) - count, count)
        length = np.minimum(count, window)[words.rows]
        starts = np.flatnonzero(place + length <= count[words.rows])
        self._tables, self._owners = [], []
        for size in np.unique(length[starts]).tolist():
            own = starts[length[starts] == size]
            codes = _code(words.hashes, own + size - 1, size)
            # Equal strings are searched for once; those that only share a hash are kept apart.
            order = np.argsort(codes, kind="stable")
            own, codes = own[order], codes[order]
            first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            group = np.repeat(first, np.diff([*first, len(own)]))
            same = _equal(words, own, words, own[group], size)
            distinct = np.unique(np.concatenate([first, np.flatnonzero(~same)]))
            head = np.where(same, own[group], own)
            by_head = np.lexsort((item[words.rows[own]], head))
            self._tables.append(_Strings(words, own[distinct], size))
            self._owners.append((head[by_head], item[words.rows[own]][by_head]))

    def search(self, text: Words) -> tuple[np.ndarray, set[tuple[int, str]]]:
        """For every word of ``text`` whether it lies in an occurrence, and the items found as (text number, item)."""
        words, pairs = len(text.starts), []
        change = np.zeros(words + 1, np.int64)
        for table, (heads, items) in zip(self._tables, self._owners):
            if words < table.length:
                continue
            places, strings = table.find(text)
            change += np.bincount(places, minlength=words + 1) - np.bincount(places + table.length, minlength=words + 1)
            found = np.unique(np.stack([text.rows[places], strings]), axis=1)
            low, high = np.searchsorted(heads, found[1], side="left"), np.searchsorted(heads, found[1], side="right")
            size = high - low
            owner = items[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
            pairs.append(np.stack([np.repeat(found[0], size), owner]))
        every = np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist() if pairs else []
        return np.cumsum(change[:-1]) > 0, {(row, self._names[i]) for row, i in every}


def _spans(text: Words, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end (characters from 0, end excluded) of every run of hit words."""
    edge = np.concatenate([[True], text.rows[1:] != text.rows[:-1]]) if len(hit) else np.zeros(0, bool)
    first = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])))
    last = np.flatnonzero(hit & np.concatenate([edge[1:] | ~hit[1:], [True]]))
    if not len(first):
        return first, first, first
    before = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
    origin = before[text.offsets[text.rows[first]]]
    return text.rows[first], before[text.starts[first]] - origin, before[text.starts[last] + text.lengths[last]] - origin


_FOUND = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """What of ``benchmark`` (``item_id``, ``text``) stands in each document.

    One row for every row of ``docs``: ``doc_id``; ``n_words``; ``n_hit``,
    how many of the words lie in an occurrence of a test string; ``items``,
    the ids of the items found, as text in ascending order; and ``spans``,
    the places of the hit passages in characters, from 0, end excluded.
    Upper- and lower-case ASCII letters count as equal, and so do all
    characters between words.

    Null and empty texts have no words. Items without words, text or id are
    not searched for; rows of one item count as that item. Benchmark text
    of more than about ``part_bytes`` is searched for in several passes, so
    the strings held by a task stay bounded.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(1, -(-total // part_bytes))
    now = ids_and_texts(docs).select("*", F.lit(None).cast("binary").alias("marks"), F.lit(None).cast("array<string>").alias("items"))
    folder = run_dir(spark, "benchmark_hits") if parts > 1 else None
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()  # about ``part_bytes``
        strings = spark.sparkContext.broadcast(TestStrings(own.column("item").to_pylist(), own.column("text").combine_chunks(), window))
        if part == parts - 1:
            return now.mapInArrow(_search(strings, last=True), _FOUND)
        now.mapInArrow(_search(strings, last=False), "doc_id long, text string, marks binary, items array<string>").write.parquet(f"{folder}/{part}")
        now = spark.read.parquet(f"{folder}/{part}")


def _search(strings: Broadcast[TestStrings], last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = strings.value
        for batch in by_bytes(batches):
            text = Words.of(batch.column("text"))
            hit, pairs = wanted.search(text)
            count = np.bincount(text.rows, minlength=batch.num_rows)
            ends = np.cumsum(count)
            items: list[set[str]] = [set(known or ()) for known in batch.column("items").to_pylist()]
            for row, item in pairs:
                items[row].add(item)
            for row, marks in enumerate(batch.column("marks").to_pylist()):
                if marks is not None:
                    hit[ends[row] - count[row] : ends[row]] |= np.unpackbits(np.frombuffer(marks, np.uint8), count=count[row]).astype(bool)
            listed = pa.array([sorted(i) for i in items], pa.list_(pa.string()))
            if not last:
                marks = pa.array([np.packbits(hit[e - n : e]).tobytes() for n, e in zip(count, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), marks, listed], ["doc_id", "text", "marks", "items"])
                continue
            rows, starts, stops = _spans(text, hit)
            places = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["start", "end"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32()), places)
            n_hit = np.bincount(text.rows[hit], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(n_hit, pa.int64()), listed, spans],
                ["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    return search


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how much of the benchmark it holds, with a digest of the items found."""
    hits = benchmark_hits(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
