"""Joining documents whose word n-grams are nearly the same, and grouping them.

Two texts with a Jaccard likeness of at least ``t`` must share one of their
rarest n-grams, namely of the first ``n - ceil(t n) + 1`` in an order that
all texts keep to. Only these prefixes are joined. Pairs are dropped when
their sizes, the places of the shared n-gram or the sizes of their parts
rule the likeness out, and each remaining pair is compared once, in full.

Groups of copies can be large, so pairs within them are not all listed.
Every text is first compared with the most central one for each n-gram of
its prefix. Then only pairs between groups that are still apart are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from opsight.llm.components import connected_components
from opsight.llm.texts import by_bytes, ids_and_texts, read_documents, run_count
from opsight.session import run_dir, shuffles_dropped_after_use

WORDS = 5
LIKENESS = 80  # per cent
_RARITY_BITS = 20  # n-grams are counted in 2 ** 20 slots by hash; the counts only order them
_BLOCK = 1 << 14  # slots whose counts are kept together
_PARTS = 32
_BATCH = 1 << 20  # bytes of text hashed at once
_KEY_BITS = 25  # keys are marked in 2 ** 25 slots by hash, 4 MB
_KEY_BLOCK = 1 << 15  # slots in one bitmap of Spark
HOT = 20_000  # sets with an n-gram that one task looks after
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WORDS)], np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


# A random number for each byte, the same for A-Z as for a-z, and the bytes that part words.
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in turn, and for each text the place after its last word, from 0."""
    _, offsets, data = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~_BLANK[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = solid[heads]
    ends = np.concatenate([[0], np.cumsum(first)])[offsets]
    starts = np.flatnonzero(first[solid])
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    size = int(solid.sum())
    within = np.arange(size) - np.repeat(starts, np.diff(starts, append=size))
    powers = np.multiply.accumulate(np.full(int(within.max()) + 1, _FACTORS[0]))
    return _mix(np.add.reduceat(_BYTES[data[solid]] * powers[within], starts)), ends


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """The distinct word n-grams of each text as ascending 64-bit hashes; shorter texts are one n-gram, blank ones none.

    Words part at ASCII white space, and A-Z count as a-z.
    """
    words, ends = _words(texts)
    out = []
    if len(words) >= WORDS:
        grams = _mix(sum(words[i : len(words) - WORDS + 1 + i] * _FACTORS[i] for i in range(WORDS)))
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(grams[a : b - WORDS + 1]))
        else:
            out.append(_mix((words[a:b] * _FACTORS[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return out


def _lists(arrays: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays or [np.zeros(0, kind)]).view(kind)))


def _node(grams: np.ndarray) -> int:
    """A number for a set of n-grams; equal sets have equal ones."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _rarity_slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)


def describe(docs: DataFrame) -> DataFrame:
    """A row for each document, and rows that count n-grams.

    ``doc_id``, ``node`` (equal for equal sets), ``size`` and ``parts`` (how
    many n-grams fall into each of 32 ranges of hashes) describe a document.
    ``block`` and ``times`` count the n-grams of one task, for so many slots
    of hashes together, and are null there.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, slots = ["doc_id", "node", "size", "parts", "block", "times"], np.zeros(1 << _RARITY_BITS, np.int64)
        for batch in by_bytes(batches, _BATCH):
            sets = shingles(batch.column("text"))
            slots += np.bincount(_rarity_slot(np.concatenate(sets)), minlength=len(slots))
            parts = [np.bincount((g >> np.uint64(59)).astype(np.int64), minlength=_PARTS).astype("<u4").tobytes() for g in sets]
            none = [pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.binary())]
            columns = [pa.array([_node(g) for g in sets]), pa.array([len(g) for g in sets], pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, *none], names)
        blocks = slots.astype("<u4").reshape(-1, _BLOCK)
        seen = np.flatnonzero(blocks.any(axis=1))
        none = pa.nulls(len(seen), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(seen), pa.binary()), pa.array(seen), pa.array([b.tobytes() for b in blocks[seen]], pa.binary())], names)

    return ids_and_texts(docs).mapInArrow(rows, "doc_id long, node long, size long, parts binary, block long, times binary")


def rarities(described: DataFrame) -> np.ndarray:
    """How many n-grams of all documents fall into each slot."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, times in zip(batch.column("block").to_pylist(), batch.column("times")):
                sums[block] = sums.get(block, 0) + np.frombuffer(times.as_buffer(), "<u4").astype("<i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([t.tobytes() for t in sums.values()], pa.binary())], ["block", "times"])

    counts = described.filter("block is not null").select("block", "times").repartition(run_count(described.sparkSession), "block")
    rarity = np.zeros(((1 << _RARITY_BITS) // _BLOCK, _BLOCK), np.int64)
    for block, times in counts.mapInArrow(add, "block long, times binary").collect():  # 8 MB at most
        rarity[block] = np.frombuffer(times, "<i8")
    return rarity.reshape(-1)


def prefixes(docs: DataFrame, rarity: np.ndarray, hot: int = HOT) -> DataFrame:
    """The rarest n-grams of each distinct set: ``gram``, ``node``, ``size`` and ``place`` in the set's order.

    ``deals`` is over 1 for an n-gram that many more sets share than is
    usual for its slot: its group is then dealt over so many tasks, about
    ``hot`` sets to each.
    """
    usual = int(np.median(rarity))
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = shared.value
        for batch in by_bytes(batches, _BATCH):
            sets = [g for g in shingles(batch.column("text")) if len(g)]
            first = [g[np.argsort(rarity[_rarity_slot(g)], kind="stable")[: len(g) - -(-len(g) * LIKENESS // 100) + 1]] for g in sets]
            columns = [pa.array([_node(g) for g in sets], pa.int64()), pa.array([len(g) for g in sets], pa.int64())]
            lists = [_lists(first, np.int64), _lists([1 + np.maximum(rarity[_rarity_slot(f)] - 2 * usual, 0) // hot for f in first], np.int64)]
            yield pa.RecordBatch.from_arrays([*columns, *lists], ["node", "size", "grams", "deals"])

    found = ids_and_texts(docs).mapInArrow(rows, "node long, size long, grams array<long>, deals array<long>")
    one = F.posexplode(F.arrays_zip("grams", "deals")).alias("place", "g")
    return found.dropDuplicates(["node"]).select("node", "size", one).select(F.col("g.grams").alias("gram"), "node", "size", F.col("place").cast("long"), "g.deals")


def _possible(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Whether two sets that share an n-gram, none before it, can be alike enough, by their sizes and its places."""
    most = F.least(size_a - place_a, size_b - place_b)
    return 100 * most >= LIKENESS * (size_a + size_b - most)


def with_hubs(found: DataFrame) -> DataFrame:
    """The n-grams that several sets have, each with the ``hub`` of its group.

    The hub is the set with the fewest rarer n-grams, so the most central
    one. Groups are read in order, a batch at a time, and never gathered.
    Where an n-gram's group is dealt over several tasks each part has a hub,
    and parts of one set are given too.
    """
    runs = run_count(found.sparkSession)
    names = ["gram", "node", "size", "place", "deals", "hub", "hub_size", "hub_place"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting = None, False  # the group's hub, and whether its own row is still to be given
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.array([batch.column(c).to_numpy() for c in (*names[:5], "deal")])
            new = np.concatenate([[last is None or (own[[0, 5], 0] != last[[0, 5]]).any()], (own[[0, 5], 1:] != own[[0, 5], :-1]).any(axis=0)])
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            hubs = own[:, at]
            if at[0] < 0:
                hubs[:, at < 0] = last[:, None]
            given = ~new | (own[4] > 1)
            given[:-1] |= ~new[1:]  # a hub that others follow
            out = np.concatenate([own[:5], hubs[1:4]])[:, given]
            if waiting and not new[0]:
                out = np.column_stack([np.concatenate([last[:5], last[1:4]]), out])
            last, waiting = hubs[:, -1], bool(new[-1] and not given[-1])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names)

    dealt = found.withColumn("deal", F.pmod("node", "deals")).repartition(runs, "gram", "deal").sortWithinPartitions("gram", "deal", "place", "node")
    return dealt.mapInArrow(rows, ", ".join(f"{n} long" for n in names))


def _alike_parts(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs that can still be alike when their sets are compared by the sizes of their parts."""

    @pandas_udf("long")
    def apart(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), "<u4").reshape(-1, _PARTS).astype(np.int64) for x in (a, b))
        return pd.Series(np.abs(a - b).sum(axis=1))

    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("parts").alias(f"parts_{side}"), F.col("doc").alias(f"doc_{side}")), side)
    total = F.col("size_a") + F.col("size_b")
    most = (total - F.col("apart")) / 2
    return pairs.withColumn("apart", apart("parts_a", "parts_b")).filter(100 * most >= LIKENESS * (total - most)).select("a", "b", "doc_a", "doc_b")


def _side(frame: DataFrame, side: str, *shared: str) -> DataFrame:
    """``frame`` with its columns, but for the ``shared`` ones, named for one side of a pair."""
    return frame.select(*shared, *(F.col(c).alias(f"{c}_{side}") for c in frame.columns if c not in shared))


def between_groups(grouped: DataFrame) -> DataFrame:
    """Pairs of sets (``a`` < ``b``) that share an n-gram, can be alike by size and place, and have different roots.

    ``grouped`` holds ``gram``, ``node``, ``size``, ``place`` and ``root``.
    For each n-gram the sizes and places that occur are compared first, then
    the groups that have fitting ones, and last their sets. So neither a
    large group of copies nor many texts from one template, not alike enough
    to link, are paired among themselves.
    """
    shapes = grouped.select("gram", "size", "place").distinct()
    groups = grouped.select("gram", "size", "place", "root").distinct()
    fitting = _side(shapes, "a", "gram").join(_side(shapes, "b", "gram"), "gram").filter(_possible(*map(F.col, ("size_a", "place_a", "size_b", "place_b"))))
    pairs = fitting.join(_side(groups, "a", "gram"), ["gram", "size_a", "place_a"]).join(_side(groups, "b", "gram"), ["gram", "size_b", "place_b"]).filter("root_a < root_b")
    # Where two sets also share the n-gram before, the pair has been found there.
    sets = grouped.withColumn("before", F.lag("gram").over(Window.partitionBy("node").orderBy("place")))
    for side in "ab":
        pairs = pairs.join(_side(sets, side, "gram"), ["gram", *(f"{c}_{side}" for c in ("size", "place", "root"))])
    pairs = pairs.filter("before_a <> before_b or before_a is null or before_b is null")
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _texts_by_key(docs: DataFrame) -> DataFrame:
    """Texts by ``doc_id`` as ``key``; of rows without one, a text for each set, by the set's number."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, _BATCH):
            nodes = [_node(grams) for grams in shingles(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch.column("text")], ["key", "text"])

    texts = ids_and_texts(docs)
    without = texts.filter("doc_id is null").select("text").mapInArrow(number, "key long, text string").dropDuplicates(["key"])
    return texts.filter("doc_id is not null").select(F.col("doc_id").alias("key"), "text").unionByName(without)


def sift_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``texts`` with a ``key`` (bigint) that ``keys`` has, and few others.

    A join still has to drop those others. But most texts that it would drop
    are gone before it, and need not be shuffled for it.
    """
    slot = F.pmod(F.xxhash64("key"), F.lit(1 << _KEY_BITS))
    marked = keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _KEY_BLOCK).alias("block")).agg(F.bitmap_construct_agg(F.col("slot") % _KEY_BLOCK).alias("bits"))
    marks = np.zeros(((1 << _KEY_BITS) // _KEY_BLOCK, _KEY_BLOCK // 8), np.uint8)
    for block, bits in marked.collect():  # 4 MB at most
        marks[block] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(marks.reshape(-1))

    @pandas_udf("boolean")
    def is_marked(slots: pd.Series) -> pd.Series:
        slots = slots.to_numpy(np.int64)
        return pd.Series((shared.value[slots >> 3] >> (slots & 7) & 1).astype(bool))

    return texts.filter(is_marked(slot))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole sets are alike enough.

    Every text is sent once to each task that compares it: ``a`` first, then
    all texts to compare with it. A popular ``a`` is sent to several tasks.
    """
    spark = pairs.sparkSession
    runs = run_count(spark)
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(runs)).cast("int"))
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / 500).alias("tasks"))
    salted = salted.join(sizes, "a").withColumn("salt", F.pmod("salt", F.least("tasks", F.lit(runs))))
    wanted = salted.select(F.col("doc_a").alias("doc"), "a", "salt", F.lit(None).cast("long").alias("b")).distinct().unionByName(salted.select(F.col("doc_b").alias("doc"), "a", "salt", "b"))
    compared = sift_texts(_texts_by_key(docs), pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("key")))
    texts = compared.join(wanted, F.col("key") == F.col("doc")).select("a", "salt", "b", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, left = None, None
        for batch in by_bytes(batches, _BATCH):
            found = []
            for a, b, grams in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), shingles(batch.column("text"))):
                if b is None:
                    if _node(grams) == a:
                        key, left = a, grams
                elif key == a and _node(grams) == b:
                    both = len(np.intersect1d(left, grams, assume_unique=True))
                    if 100 * both >= LIKENESS * (len(left) + len(grams) - both):
                        found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return texts.repartition(runs, "a", "salt").sortWithinPartitions("a", "salt", F.asc_nulls_first("b")).mapInArrow(compare, "a long, b long")


def _members_and_roots(docs: DataFrame, hot: int) -> tuple[DataFrame, DataFrame]:
    """The set of every document, and for every set that is not the smallest of its group that one; both stored."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(describe(docs), "documents")
    members = described.filter("block is null").select("doc_id", "node", "size", "parts")
    nodes = members.filter("size > 0").groupBy("node").agg(F.coalesce(F.min("doc_id"), "node").alias("doc"), F.first("size").alias("size"), F.first("parts").alias("parts"))

    shared = stored(with_hubs(prefixes(docs, rarities(described), hot)), "prefixes")
    hubs = shared.filter("deals > 1 and node = hub").select("gram", "node", "size", "place", F.lit(1).cast("long").alias("deals"))
    to_hubs = shared.unionByName(with_hubs(hubs)).filter("node <> hub").filter(_possible(F.col("size"), F.col("place"), F.col("hub_size"), F.col("hub_place"))).select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    first = stored(_verified(stored(_alike_parts(to_hubs, nodes), "first_pairs"), docs), "first_links")
    groups = connected_components(first, f"{folder}/first_groups")

    grouped = shared.select("gram", "node", "size", "place").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # In a pair that can be alike, the smaller set could also be alike to one of its own size and place.
    open_ended = F.bool_or(_possible(*map(F.col, ("size", "place", "size", "place"))))
    apart = grouped.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("most"), open_ended.alias("open")).filter("least <> most and open").select("gram")
    between = between_groups(stored(grouped.join(apart, "gram"), "apart"))
    tried = to_hubs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    untried = stored(_alike_parts(between.join(tried, ["a", "b"], "left_anti"), nodes), "second_pairs")
    second = stored(_verified(untried, docs), "second_links")

    links = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(second)
    return members, connected_components(links, f"{folder}/groups")


def near_duplicates(docs: DataFrame, hot: int = HOT) -> DataFrame:
    """For every document its ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two documents link when their sets of five-word n-grams have a Jaccard
    likeness of at least 0.8. Null and blank texts have no n-grams and link
    with nothing. Repeated rows link like any copies. A row without
    ``doc_id`` links too but lends its component no id. ``hot`` is the
    number of sets with one n-gram from which several tasks share them; it
    doesn't change the result.
    """
    with shuffles_dropped_after_use(docs.sparkSession):
        members, roots = _members_and_roots(docs, hot)
    placed = members.join(roots, "node", "left").withColumn("root", F.when(F.col("size") > 0, F.coalesce("root", "node")))
    smallest = placed.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "root", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_duplicates(read_documents(spark, data_dir))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that are nearly equal to one with a smaller id, with all their columns.

    Rows that repeat an id stay together. Rows without ``doc_id`` are kept.
    """
    surplus = near_duplicates(docs).filter("component_id <> doc_id").select(F.col("doc_id").alias("surplus")).distinct()
    return docs.join(surplus, docs["doc_id"] == surplus["surplus"], "left_anti")
