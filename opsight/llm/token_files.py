"""Token ids of a corpus in compact files, written in order of document id.

Ids are numbered anew by falling frequency, so that the commonest 256 take
one byte and nearly all others two. A document's row holds the bytes of its
ids without gaps (``data``) and, apart from them, two bits for each id that
say how many bytes it takes (``control``). Whole arrays are decoded with one
lookup per control byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.llm.chunks import vocabulary_size, word_encoder
from opsight.llm.texts import LAST_KEY, by_bytes, ids_and_texts, read_documents, run_count, run_cuts, run_of
from opsight.llm.token_counts import WORD_VOCABULARY, vocabulary_file
from opsight.session import run_dir

# For each control byte, the bytes taken by the four ids that it describes.
_TAKEN = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each of several lists of so many entries."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def pack_lists(numbers: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of several lists of unsigned 32-bit ``numbers``, which follow each other with ``counts`` entries."""
    numbers = np.ascontiguousarray(numbers, dtype="<u4")
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = -(-counts // 4)
    codes = np.zeros(4 * fours.sum(), np.uint8)
    codes[np.repeat(4 * (np.cumsum(fours) - fours), counts) + _within(counts)] = more
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    taken = np.concatenate([[0], np.cumsum(more + np.int64(1))])[np.concatenate([[0], np.cumsum(counts)])]
    return binary_array(control, np.concatenate([[0], np.cumsum(fours)])), binary_array(data, taken)


def unpack_lists(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The numbers of all lists that ``pack_lists`` packed, one after another."""
    codes = _TAKEN[_bytes_of(control)].reshape(-1)
    fours = -(-counts // 4)
    taken = codes[np.repeat(4 * (np.cumsum(fours) - fours), counts) + _within(counts)]
    out = np.zeros((len(taken), 4), np.uint8)
    out[np.arange(4) < taken[:, None]] = _bytes_of(data)
    return out.view("<u4").reshape(-1)


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A column of bytes: row i holds ``data`` from ``ends[i]`` to ``ends[i + 1]`` (in bytes)."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _bytes_of(column: pa.Array) -> np.ndarray:
    """All bytes of a column without nulls, one row after another."""
    if not len(column):
        return np.zeros(0, np.uint8)
    ends = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]


def encode_and_count(docs: DataFrame, vocabulary: str, end_id: int, width: str = "<u4") -> DataFrame:
    """The ids of every document, ``end_id`` after each, and rows that count them.

    ``tokens`` holds a document's ids as integers of the type ``width``.
    ``id`` and ``n`` say how often an id occurs in one task; they are null in
    documents' rows.
    """
    words = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total, names = word_encoder(words.value), np.zeros(1 << 16, np.int64), ["doc_id", "tokens", "id", "n"]
        for batch in by_bytes(batches):
            ids, ends = encoder.encode(batch.column("text").to_pylist())
            ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
            ids = ids.astype(width)
            tokens = binary_array(ids, ends * ids.itemsize)
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens, none, none], names)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.int64()), pa.nulls(len(seen), pa.binary()), pa.array(seen), pa.array(total[seen])], names)

    return ids_and_texts(docs).mapInArrow(encode, "doc_id long, tokens binary, id long, n long")


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1) -> None:
    """Encode every document, append ``end_id``, and write the ids below ``folder``.

    ``folder/ranks`` lists the ids by falling frequency (at most one row for
    each entry of the vocabulary). ``folder/tokens`` has a row for each
    document: ``run`` (runs follow each other in order of ``doc_id``),
    ``start`` (ids before it in its run), ``n_tokens``, ``control`` and
    ``data``. Null ids come last; rows that repeat an id stand side by side,
    shorter ones first. Null texts are written as empty ones.
    """
    spark = docs.sparkSession
    width = "<u2" if vocabulary_size(Path(vocabulary).read_bytes()) <= 1 << 16 else "<u4"
    encode_and_count(docs, vocabulary, end_id, width).write.option("compression", "zstd").parquet(f"{folder}/unranked")
    unranked = spark.read.parquet(f"{folder}/unranked")
    counts = unranked.filter("id is not null").groupBy("id").agg(F.sum("n").alias("n"))
    order = [r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()]  # at most the vocabulary
    ranks = np.zeros(max(order, default=0) + 1, np.uint32)
    ranks[order] = np.arange(len(order))
    spark.createDataFrame(pa.table({"rank": pa.array(range(len(order)), pa.int64()), "id": pa.array(order, pa.int64())})).write.parquet(f"{folder}/ranks")
    shared = spark.sparkContext.broadcast(ranks)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        for batch in by_bytes(batches, column="tokens"):
            tokens = batch.column("tokens")
            counts = pa.compute.binary_length(tokens).to_numpy().astype(np.int64) // np.dtype(width).itemsize
            packed = pack_lists(ranks[_bytes_of(tokens).view(width)], counts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), *packed], ["doc_id", "n_tokens", "control", "data"])

    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_KEY))
    runs = run_count(spark)
    cuts = run_cuts(docs.select(key.alias("key")), "key", runs)
    before = Window.partitionBy("run").orderBy(F.asc_nulls_last("doc_id"), "n_tokens", "data").rowsBetween(Window.unboundedPreceding, -1)
    (
        unranked.filter("id is null")
        .select("doc_id", "tokens")
        .mapInArrow(rank, "doc_id long, n_tokens long, control binary, data binary")
        .withColumn("run", run_of(cuts)(key))
        .repartitionById(runs, "run")  # so that files follow each other, too
        .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .write.option("compression", "zstd")
        .parquet(f"{folder}/tokens")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``write_token_files``: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all documents before it; ``tokens`` holds
    the document's ids as little-endian unsigned 32-bit integers.
    """
    order = np.array([r["id"] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], dtype="<u4")
    rows = spark.read.parquet(f"{folder}/tokens")
    totals = sorted(rows.groupBy("run").agg(F.sum("n_tokens").alias("n")).collect())  # one row a run
    before = dict(zip((r["run"] for r in totals), np.cumsum([0, *(r["n"] for r in totals)]).tolist()))
    shared = spark.sparkContext.broadcast((order, before))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, before = shared.value
        for batch in by_bytes(batches, column="data"):
            counts = batch.column("n_tokens").to_numpy()
            ids = order[unpack_lists(batch.column("control"), batch.column("data"), counts)]
            tokens = binary_array(ids, 4 * np.concatenate([[0], np.cumsum(counts)]))
            starts = [before[r] + s for r, s in zip(batch.column("run").to_pylist(), batch.column("start").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(starts, pa.int64()), batch.column("n_tokens"), tokens],
                ["doc_id", "start", "n_tokens", "tokens"],
            )

    return rows.mapInArrow(decode, "doc_id long, start long, n_tokens long, tokens binary")


def document_token_files(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token files of all documents and list what they hold, with a checksum of each document's ids."""
    folder = run_dir(spark, "token_files")
    write_token_files(read_documents(spark, data_dir), vocabulary or vocabulary_file(WORD_VOCABULARY), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
