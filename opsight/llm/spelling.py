"""Grouping words with their misspellings and spelling variants.

Two words are near if one inserted, deleted or replaced letter turns one
into the other. A word's standard form is its most frequent near word, if
that is clearly more frequent than the word itself.

Near words are looked up in a bit-sliced index: for each position and letter
a row of bits says which words of a block have that letter there. A word is
read letter by letter, and a few bit operations on whole rows keep track of
all words that agree so far and of those that differ by one letter so far:
the latter are read one position further on for an inserted letter, one
back for a deleted one, and in step for a replaced one.

Near words agree in their first or in their last letters, so a word is only
compared with the blocks of words that share one of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.llm.texts import run_count
from opsight.session import run_dir

_BLOCK = 16_384  # words of a block, about
_SHORT = 32  # longer words are compared with those of nearly their own length only
_AT_ONCE = 1 << 14  # 64-bit parts of rows worked on at once
_NEAR = "word string, n_near long, best string, best_n long"


class PositionIndex:
    """Bit rows over ``words`` for every position and letter; a word's bit is its place in the list."""

    def __init__(self, words: list[str]):
        letters, self.lengths = _letters(words)
        self.alphabet = np.unique(letters)
        self.parts = -(-len(words) // 64)
        # One more position before the first, two after the last and one more letter have no words.
        self.rows = np.zeros((letters.shape[1] + 3, len(self.alphabet) + 1, self.parts), np.uint64)
        word, position = np.nonzero(np.arange(letters.shape[1]) < self.lengths[:, None])
        letter = np.searchsorted(self.alphabet, letters[word, position])
        at = np.ravel_multi_index((position + 1, letter, word >> 6), self.rows.shape)
        np.bitwise_or.at(self.rows.reshape(-1), at, np.uint64(1) << (word & 63).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        return np.packbits(np.pad(self.lengths == length, (0, 64 * self.parts - len(self.lengths))), bitorder="little").view(np.uint64)

    def codes(self, letters: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at, len(self.alphabet))

    def near(self, codes: np.ndarray) -> np.ndarray:
        """For words of one length, given by the codes of their letters, the bits of all words that differ by one letter."""
        count, length = codes.shape
        equal = np.full((count, self.parts), ~np.uint64(0))
        replaced, inserted, deleted = (np.zeros_like(equal) for _ in range(3))
        for i in range(min(length, len(self.rows) - 2)):
            letter = codes[:, i]
            here = self.rows[i + 1][letter]
            deleted &= self.rows[i][letter]
            deleted |= equal
            inserted |= equal
            inserted &= self.rows[i + 2][letter]
            replaced &= here
            replaced |= equal & ~here
            equal &= here
        return replaced & self.of_length(length) | deleted & self.of_length(length - 1) | (inserted | equal) & self.of_length(length + 1)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points, a row for each word, and the words' lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = max(1, int(lengths.max(initial=0)))
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width), lengths


def _compare(words: list[str], counts: list[int], asked: list[str], head: int, by_head: bool, top: int) -> Iterator[tuple[str, int, str, int]]:
    """For each of ``asked`` with near words among ``words``: their number and the most frequent one."""
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    index = PositionIndex([words[i] for i in order])
    top_words = index.of_length(top)
    for length, alike in groupby(sorted(asked, key=len), key=len):
        alike = list(alike)
        codes = index.codes(_letters(alike)[0])
        for at in range(0, len(alike), max(1, _AT_ONCE // index.parts)):
            some = codes[at : at + max(1, _AT_ONCE // index.parts)]
            near = index.near(some)
            if length == top:  # two such words are compared in the next group of lengths
                near &= ~top_words
            if not by_head:  # words that share their beginning, too, are compared there
                near &= ~np.bitwise_and.reduce([index.rows[i + 1][some[:, i]] for i in range(head)]) if head else np.uint64(0)
            found = np.flatnonzero(near.any(axis=1))
            near = near[found]
            number = np.bitwise_count(near).sum(axis=1)
            part = (near != 0).argmax(axis=1)
            bits = near[np.arange(len(found)), part]
            best = 64 * part + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
            for row, many, first in zip(found.tolist(), number.tolist(), best.tolist()):
                yield alike[at + row], many, words[order[first]], counts[order[first]]


def _places(word: Column, head: int, tail: int) -> Column:
    """The groups in which a word meets its near words: by beginning and by ending, and for long words by length."""
    length = F.length(word)
    size = F.greatest(length - _SHORT, F.lit(0))
    sizes = F.array_distinct(F.array(size, F.greatest(size - 1, F.lit(0))))
    start, end = F.substring(word, 1, head), F.right(word, F.lit(tail))
    return F.flatten(F.transform(sizes, lambda s: F.array(F.struct(s.alias("size"), F.lit(True).alias("by_head"), start.alias("part")), F.struct(s.alias("size"), F.lit(False).alias("by_head"), end.alias("part")))))


def near_words(vocabulary: DataFrame, min_chars: int = 1, block: int = _BLOCK) -> DataFrame:
    """For every word of ``vocabulary`` with near words: ``n_near``, their number, and ``best``, the most frequent one, with its ``best_n``.

    ``vocabulary`` has each ``word`` once, with its number ``n``; no word is
    shorter than ``min_chars``. Ties go to the smaller word. Groups of more
    than ``block`` words are cut, and every part is compared with every
    other, so no task holds more than two parts and no pair is missed.
    """
    head = min(2, min_chars // 2)
    tail = min(3, min_chars - head)
    placed = vocabulary.select("word", "n", F.explode(_places(F.col("word"), head, tail)).alias("place"))
    parts = placed.groupBy("place").agg(F.ceil(F.count("*") / F.lit(block)).alias("parts")).filter("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    # In a group of several parts, a word is looked up in all parts, and its own part serves the words of all.
    meets = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.when(
        other == own, F.array(F.struct(own.alias("listed"), own.alias("asked"), F.lit(True).alias("lists"), F.lit(True).alias("asks"))),
    ).otherwise(F.array(
        F.struct(own.alias("listed"), other.alias("asked"), F.lit(True).alias("lists"), F.lit(False).alias("asks")),
        F.struct(other.alias("listed"), own.alias("asked"), F.lit(False).alias("lists"), F.lit(True).alias("asks")),
    ))))
    group = ["size", "by_head", "part", "listed", "asked"]
    # Every such group has more than ``block`` words, so there are few of them.
    rows = placed.join(F.broadcast(parts), "place", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    rows = rows.select("word", "n", "place.*", F.inline(meets)).repartition(run_count(vocabulary.sparkSession), *group).sortWithinPartitions(*group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, int, str, int]] = []
        every = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*group, "word", "n", "lists", "asks"))))
        for (size, by_head, *_), members in groupby(every, key=lambda row: row[:5]):
            members = [row[5:] for row in members]
            listed = [(word, n) for word, n, lists, _ in members if lists]
            asked = [word for word, _, _, asks in members if asks]
            if listed and asked and len(members) > 1:
                found += _compare([w for w, _ in listed], [n for _, n in listed], asked, head, by_head, size + _SHORT + 1)
            if len(found) > 50_000:
                yield _batch(found)
                found = []
        yield _batch(found)

    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    return rows.mapInArrow(compare, _NEAR).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", F.col("b.word").alias("best"), (-F.col("b.less")).alias("best_n"))


def _batch(found: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "best", "best_n"])


def _follow(forms: DataFrame, folder: str) -> DataFrame:
    """For every word with a ``form`` the end of its chain of forms, as ``root``.

    Each step doubles the part of a chain that is followed. A form is more
    frequent than its word by the same factor each time, so chains are short.
    """
    spark, step = forms.sparkSession, 0
    now = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        now.write.parquet(f"{folder}/roots{step}")
        now = spark.read.parquet(f"{folder}/roots{step}")
        if not now.filter("moved").limit(1).count():
            return now.select("word", "root")
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now, step = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), step + 1


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """The standard form of every word that occurs at least ``min_count`` times and has at least ``min_chars`` letters.

    ``words`` has a row for each occurrence, in the column ``word``; nulls
    are left out. One row per distinct word: ``word``; ``form``, its most
    frequent near word (the smaller of equally frequent ones) if that is at
    least ``factor`` (2 or more) times as frequent, else null; ``root``, reached from the
    word by going from form to form, the word itself if it has none; ``n``,
    its occurrences; ``n_near``, the number of its near words; and
    ``form_n``, the occurrences of its form.
    """
    spark = words.sparkSession
    folder = run_dir(spark, "spelling")
    words.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    clear = F.col("best_n") >= factor * F.col("n")
    (
        vocabulary.join(near_words(vocabulary, min_chars), "word", "left")
        .select("word", F.when(clear, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best_n")).alias("form_n"))
        .write.parquet(f"{folder}/forms")
    )
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _follow(forms.filter("form is not null"), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_words(docs: DataFrame) -> DataFrame:
    """The words of every text, as ``doc_id`` and ``word``: runs of Latin letters up to U+00FF, with A-Z lower-cased.

    Null texts have no words.
    """
    letters = "abcdefghijklmnopqrstuvwxyz"
    lowered = F.translate("text", letters.upper(), letters)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.regexp_extract_all(lowered, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))).alias("word"))
