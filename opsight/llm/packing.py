"""Packing documents into as few fixed-length training sequences as possible.

How pieces fit together depends on their lengths alone, and there are at
most as many lengths as a sequence has tokens. So the fitting is done on
the histogram of lengths: a linear program over configurations (sets of
lengths that fit one sequence) is solved by multiplicative weights, where a
knapsack over the current weights finds the best configurations; the
solution is rounded to whole sequences and what remains is placed by best
fit. Every piece then looks up its place by its number among the pieces of
its length. The driver's work and memory depend on the sequence length, not
on the number of documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.llm.chunks import byte_encoder
from opsight.llm.texts import by_bytes, ids_and_texts, read_documents
from opsight.llm.token_counts import vocabulary_file
from opsight.session import run_dir

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
_NUMBER_BITS = 40  # pieces of one length are numbered below 2 ** 40
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of every document's token ids, each of at most ``capacity`` ids.

    A document is the ids of its text and then ``end_id``. Longer ones are
    cut so that all pieces but the first are full. ``part`` and ``nth``
    number the pieces of one length: ``nth`` counts them within the task
    ``part``. A null text is an empty one and gives a piece with the end id.
    """
    words = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = byte_encoder(words.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in by_bytes(batches):
            ids, ends = encoder.encode(batch.column("text").to_pylist())
            ids, rows = ids.astype("<u4"), []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), ends.tolist(), ends[1:].tolist()):
                tokens = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                first = len(tokens) % capacity or capacity
                for piece, start in enumerate((0, *range(first, len(tokens), capacity))):
                    own = tokens[start : first if piece == 0 else start + capacity]
                    rows.append((doc, piece, start, len(own), zlib.crc32(own.tobytes()), part, int(seen[len(own)])))
                    seen[len(own)] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in _PIECE.split(", ")])

    return ids_and_texts(docs).mapInArrow(cut, _PIECE)


def _best_fill(worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to the capacity, the most worth that fits in it, and the last length taken (0: none)."""
    best, last = np.zeros(len(worth)), np.zeros(len(worth), np.int64)
    for room in range(1, len(worth)):
        with_length = worth[1 : room + 1] + best[room - 1 :: -1]
        k = int(with_length.argmax())
        if with_length[k] > best[room - 1]:
            best[room], last[room] = with_length[k], k + 1
        else:
            best[room], last[room] = best[room - 1], last[room - 1]
    return best, last


def configurations(counts: np.ndarray, rounds: int = 6, rate: float = 4.0) -> Counter:
    """A fractional packing: how often to use each configuration, a sorted tuple of lengths.

    ``counts[l]`` is the number of pieces of length ``l``; the last index is
    the capacity. Each round covers an equal share of every length. Weights
    start at a length's share of a sequence and fall as it runs ahead of
    its share, so the knapsack fills up with lengths that lag behind.
    """
    capacity, lengths = len(counts) - 1, np.flatnonzero(counts)
    use: Counter = Counter()
    covered = np.zeros(len(counts))
    share = np.arange(len(counts)) / capacity
    need = np.maximum(counts, 1)
    for done in range(1, rounds + 1):
        worth = np.where(counts > 0, share * np.exp(-rate * np.maximum(covered / need - (done - 1) / rounds, 0)), -1.0)
        _, last = _best_fill(worth)
        for length in lengths[::-1].tolist():
            lag = counts[length] * done / rounds - covered[length]
            if lag <= 0:
                continue
            chosen, room = [length], capacity - length
            while room and last[room]:
                chosen.append(int(last[room]))
                room -= chosen[-1]
            times = lag / chosen.count(length)
            use[tuple(sorted(chosen, reverse=True))] += times
            for one in chosen:
                covered[one] += times
    return use


def whole_sequences(counts: np.ndarray, use: Counter, up: bool = True) -> Counter:
    """Round a fractional packing to whole sequences that hold every piece exactly once.

    The fullest configurations go first, as often as pieces are left for
    them, their numbers rounded ``up`` or down; the rest is placed by best
    fit, longest pieces first.
    """
    capacity, left, packed = len(counts) - 1, counts.astype(np.int64).tolist(), Counter()
    for chosen, times in sorted(use.items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
        own = Counter(chosen)
        if (times := min(math.ceil(times - 0.01) if up else math.floor(times + 0.01), *(left[k] // n for k, n in own.items()))) > 0:
            packed[chosen] += times
            for k, n in own.items():
                left[k] -= n * times
    open_bins: dict[int, Counter] = {capacity: Counter()}  # by room left, the contents of started sequences
    rooms = np.zeros(capacity + 1, np.int64)
    for length in range(capacity, 0, -1):
        while left[length]:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = int(fitting[0]) + length
                content, most = next(iter(open_bins[room].items()))
            else:
                room, content, most = capacity, (), -(-left[length] // (capacity // length))
            each = min(room // length, left[length])
            times = min(most, left[length] // each)
            if content:
                rooms[room] -= times
                open_bins[room][content] -= times
                if not open_bins[room][content]:
                    del open_bins[room][content]
            now = room - each * length
            open_bins.setdefault(now, Counter())[content + (length,) * each] += times
            rooms[now] += times
            left[length] -= each * times
    for contents in open_bins.values():
        packed.update(contents)
    return packed


def fewest_sequences(counts: np.ndarray) -> Counter:
    """The best whole packing found for pieces of these lengths: how often each content of a sequence occurs.

    The linear program is solved in more and more rounds, and each solution
    rounded up and down, until the packing is within 0.05 % of the fewest
    sequences that could hold all tokens. If some lengths leave a wider gap,
    rounding no configuration at all, which is plain best fit, counts too.
    """
    tokens = int((counts * np.arange(len(counts))).sum())
    enough = -(-tokens // (len(counts) - 1)) * 1.0005
    best = None
    for rounds in (6, 24, 80):
        use = configurations(counts, rounds)
        for up in (True, False):
            found = whole_sequences(counts, use, up)
            if best is None or found.total() < best.total():
                best = found
            if best.total() <= enough:
                return best
    return min(best, whole_sequences(counts, Counter()), key=Counter.total)


def _places(packed: Counter) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: for a run of their numbers, the sequences and offsets."""
    next_number, rows, sequence = Counter(), [], 0
    for chosen, times in sorted(packed.items()):
        offset = 0
        for length, each in sorted(Counter(chosen).items(), reverse=True):
            rows.append((length, next_number[length], each, sequence, offset))
            next_number[length] += each * times
            offset += each * length
        sequence += times
    rows.sort()
    return dict(zip(("length", "first", "each", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 5).T.copy()))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, without gaps from 0.

    ``pieces`` has ``length`` (1 to ``capacity``) and numbers the pieces of
    a length by ``part`` and ``nth`` as ``token_pieces`` does. It is read
    several times, so store it first. No pieces give no rows.
    """
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["n"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(fewest_sequences(counts)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = places.value
        keys = (to["length"] << _NUMBER_BITS) + to["first"]
        for batch in batches:
            if not batch.num_rows:
                continue
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.searchsorted(keys, (length << _NUMBER_BITS) + number, side="right") - 1
            nth = number - to["first"][at]
            columns = {c: batch.column(c) for c in batch.schema.names if c != "number"}
            columns["sequence_id"] = pa.array(to["sequence"][at] + nth // to["each"][at])
            columns["offset"] = pa.array(to["offset"][at] + nth % to["each"][at] * length)
            yield pa.RecordBatch.from_pydict(columns)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = [c for c in pieces.columns if c not in ("part", "nth", "sequence_id", "offset")]
    numbered = pieces.join(sizes, ["length", "part"]).select(*own, (F.col("before") + F.col("nth")).alias("number"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*own).schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize all documents and pack their pieces into sequences of ``capacity`` tokens.

    One row a piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``. The pieces, without their ids, are
    stored once in the shared folder.
    """
    spark = docs.sparkSession
    stored = f"{run_dir(spark, 'packing')}/pieces"
    token_pieces(docs, vocabulary or vocabulary_file(BYTE_VOCABULARY), capacity).write.parquet(stored)
    packed = pack(spark.read.parquet(stored), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_documents(spark, data_dir))
