"""Winnowed fingerprints of documents, and how alike neighbouring documents are.

All runs of ``gram`` characters of a text are hashed, and from every window
of ``window`` neighbouring hashes the smallest is kept, the rightmost one of
equals. Any passage of at least ``gram + window - 1`` characters that two
texts share then leaves a hash in common, at a known position in either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.texts import LAST_KEY, by_bytes, ids_and_texts, read_documents, run_count, run_cuts, run_of

GRAM, WINDOW = 12, 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that no character is lost when hashes are multiplied by its powers


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen 32-bit hashes of a text and the characters where their grams start, in order.

    A text shorter than a gram is hashed whole; an empty one has no hashes.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(points))
    rolling, size = points + np.uint64(1), 1
    for bit in bin(gram)[3:]:  # the hash of a run from those of its two halves, and one character more for odd sizes
        rolling = rolling[: len(rolling) - size] * np.uint64(pow(_BASE, size, 1 << 64)) + rolling[size:]
        size *= 2
        if bit == "1":
            rolling = rolling[:-1] * np.uint64(_BASE) + (points[size : size + len(rolling) - 1] + np.uint64(1))
            size += 1
    mixed = rolling ^ rolling >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    places = np.arange(len(mixed), dtype=np.uint64)
    # Smallest hash first, then the rightmost place.
    keys = (mixed & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places)
    least = _least(keys, min(window, len(keys)))
    chosen = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (chosen >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))).astype(np.int64)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of distinct hashes that two fingerprints have in common; 1 for two without any."""
    one, other = np.unique(one), np.unique(other)
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (len(one) + len(other) - both) if len(one) or len(other) else 1.0


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and its ``hashes`` with their ``positions`` (in characters), both in text order.

    A null text is an empty one, with no hashes. Repeated rows are kept.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            hashes, positions = zip(*(winnow(t, gram, window) for t in batch.column("text").to_pylist()))
            columns = [pa.array([h.astype(np.int64) for h in hashes], pa.list_(pa.int64())), pa.array(positions, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "hashes", "positions"])

    return ids_and_texts(docs).mapInArrow(choose, "doc_id long, hashes array<long>, positions array<long>")


@dataclass
class _Document:
    run: int
    doc_id: int | None
    text: str
    hashes: np.ndarray
    positions: np.ndarray


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Compare every document's fingerprint with those of an edited copy and of the next document.

    Documents are taken by descending ``doc_id``, null ids last and rows
    with the same id by their text; after the last comes the first. In the
    edited copy the last third of the characters is replaced by the first
    as many of the next document. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, the fingerprints as hexadecimal text, eight digits a
    hash, the two likenesses, and for each hash of the document's own
    fingerprint the character where its gram starts (``positions``).

    The table is cut into runs of ids; the first document of a run is also
    sent to the run before it. Runs are read as streams, two texts at a time.
    """
    spark = docs.sparkSession
    key = F.coalesce(-F.col("doc_id").cast("long"), F.lit(LAST_KEY))
    keys = docs.select(key.alias("key"))
    runs = run_count(spark)
    cuts = run_cuts(keys, "key", runs)
    heads = np.array(sorted(r["k"] for r in keys.groupBy(run_of(cuts)("key")).agg(F.min("key").alias("k")).collect()), np.int64)
    last = max(len(heads) - 1, 0)
    own = run_of(heads)(key) - 1
    # A head's copy goes to the run before it; that of the first document to the last run.
    before = F.when(F.get(F.lit(heads.tolist()), own) == key, F.when(own == 0, last).otherwise(own - 1)) if len(heads) else F.lit(None).cast("int")
    sent = F.array_compact(F.array(F.struct(own.alias("run"), F.lit(False).alias("copy")), F.when(before.isNotNull(), F.struct(before.alias("run"), F.lit(True).alias("copy")))))
    dealt = (
        ids_and_texts(docs)
        .withColumn("sent", F.explode(sent))
        .select("doc_id", "text", "sent.run", "sent.copy")
        .repartitionById(runs, "run")
        .sortWithinPartitions("run", "copy", F.desc_nulls_last("doc_id"), "text")
    )
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, positions array<long>"
    names, kinds = [c.split()[0] for c in schema.split(", ")], [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.int64())]

    def compared(doc: _Document, following: _Document) -> tuple:
        third = len(doc.text) // 3
        edited = doc.text[: len(doc.text) - third] + following.text[:third]
        hashes = winnow(edited)[0]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        shown = (h.astype(">u4").tobytes().hex() for h in (doc.hashes, hashes))
        return (doc.doc_id, len(doc.text), digest, *shown, likeness(doc.hashes, hashes), likeness(doc.hashes, following.hashes), doc.positions)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in by_bytes(batches):
            rows = []
            for doc_id, text, run, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "run", "copy"))):
                doc = _Document(run, doc_id, text, *winnow(text))
                if waiting and waiting.run == run:
                    rows.append(compared(waiting, doc))
                waiting = None if copy else doc
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return dealt.mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document."""
    return compare_neighbours(read_documents(spark, data_dir))
