"""A trie of conversations: which openings are shared, by how many, and what sharing them saves.

Serving or training on conversations that begin alike can reuse the work
done for the common beginning. A node of the trie stands for a distinct
sequence of first turns.

Conversations are sorted by their turns and dealt over tasks in ranges of
that order. Each task lays its conversations out as a matrix, one row each
and one column a turn, padded with -1. A node starts wherever a turn or any
turn before it differs from the row above, so the nodes of all depths and
their totals come from a few array operations. Only the nodes that reach
over the border between two tasks are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.texts import run_count
from opsight.session import run_dir

_COLUMNS = 16  # turns laid out in one matrix; longer conversations go on in the next
_SHARD_TURNS = 2_000_000  # turns and conversations of one task, about

_NODE = "a long, b long, parent_a long, parent_b long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, last_bytes long"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, in order, each as a 128-bit key (``a``, ``b``) and its text's ``bytes``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn
    number comes first; turns of equal number get an order that depends on
    their role and text only.
    Null roles and texts count as empty ones. Rows without ``conv_id`` are
    left out. Texts themselves are not moved.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keyed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.xxhash64(role, text).alias("a"),
            F.xxhash64(text, role, F.lit(1)).alias("b"),
            F.octet_length(text).cast("long").alias("bytes"),
        ).alias("t"),
    )
    # A null sorts before every value, also inside a struct.
    return keyed.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list("t")), lambda t: t.dropFields("turn")).alias("turns"))


def _mixed(key: np.ndarray, turn: np.ndarray, factor: int) -> np.ndarray:
    key = (key ^ (key >> np.uint64(32))) * np.uint64(factor) + turn
    return (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _order(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray, convs: np.ndarray) -> np.ndarray:
    """Rows in ascending order of their turns, shorter ones first, then of ``convs``."""
    by_conv = np.argsort(convs, kind="stable")
    sorted_rest = np.zeros(0, np.int64)
    for first in range((max(lengths.max(initial=0), 1) - 1) // _COLUMNS * _COLUMNS, -1, -_COLUMNS):
        ending = by_conv[(lengths[by_conv] > first) & (lengths[by_conv] <= first + _COLUMNS)]
        rows = np.concatenate([ending, sorted_rest])
        sorted_rest = rows[np.lexsort(_matrix(turns, starts, lengths, rows, first).T[::-1])]
    return np.concatenate([by_conv[lengths[by_conv] == 0], sorted_rest])


def _matrix(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, first: int) -> np.ndarray:
    """Turns ``first`` and following of ``rows``, as many columns as needed up to a limit, padded with -1."""
    width = int(min(_COLUMNS, max(lengths[rows].max(initial=0) - first, 1)))
    columns = first + np.arange(width)
    there = columns < lengths[rows][:, None]
    return np.where(there, turns[np.where(there, starts[rows][:, None] + columns, 0)] if len(turns) else -1, -1)


def trie_nodes(convs: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> Iterator[dict[str, np.ndarray | pa.Array]]:
    """Every node of some conversations, one depth after another from the deepest.

    ``a``, ``b`` and ``sizes`` hold all turns, one conversation after another.
    ``border`` marks the nodes that the first or the last conversation is in,
    which others before or after these may share.
    """
    if not len(convs):
        return
    by_key = np.lexsort((b, a))
    new = np.concatenate([[False], (a[by_key][1:] != a[by_key][:-1]) | (b[by_key][1:] != b[by_key][:-1])])[: len(a)]
    turns = np.empty(len(a), np.int64)
    turns[by_key] = np.cumsum(new)  # numbers in the order of the keys
    starts = np.cumsum(lengths) - lengths
    order = _order(turns, starts, lengths, convs)
    convs, lengths, starts = convs[order], lengths[order], starts[order]

    # Downwards: where nodes start. ``rows`` are those that go on at this depth.
    rows, changed = np.arange(len(convs)), np.arange(len(convs)) == 0
    key_a, key_b = np.zeros(len(convs), np.uint64), np.full(len(convs), 1, np.uint64)
    levels = [(rows, np.zeros(1, np.int64), key_a[:1].copy(), key_b[:1].copy(), np.zeros(1, np.int64))]
    for first in range(0, int(lengths.max()), _COLUMNS):
        going = lengths[rows] > first
        rows, changed = rows[going], changed[going] | np.concatenate([[True], ~going[:-1]])[going]
        matrix = _matrix(turns, starts, lengths, rows, first)
        differs = np.concatenate([np.ones((1, matrix.shape[1]), bool), matrix[1:] != matrix[:-1]])
        differs[:, 0] |= changed
        starts_node = np.logical_or.accumulate(differs, axis=1)
        for column in range(matrix.shape[1]):
            there = np.flatnonzero(matrix[:, column] >= 0)
            own = rows[there]
            at = starts[own] + first + column
            key_a[own], key_b[own] = _mixed(key_a[own], a[at].view(np.uint64), 0x9E3779B97F4A7C15), _mixed(key_b[own], b[at].view(np.uint64), 0xC2B2AE3D27D4EB4F)
            heads = np.flatnonzero(starts_node[there, column])
            levels.append((own, heads, key_a[own[heads]], key_b[own[heads]], sizes[at[heads]]))
        changed = starts_node[:, -1]

    # Upwards: totals of subtrees, kept at the row where a node starts.
    leaves, saved, children = np.zeros(len(convs), np.int64), np.zeros(len(convs), np.int64), np.zeros(len(convs), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        own, heads, node_a, node_b, last = levels[depth]
        tops = own[heads]
        count = np.diff(np.append(heads, len(own)))
        n_children = np.add.reduceat(children[own], heads)
        leaves[tops] += n_children == 0
        saved[tops] += (count - 1) * last
        members = np.minimum.reduceat(convs[own], heads)
        ending = lengths[own] == depth
        ends = np.concatenate([[0], np.cumsum(np.add.reduceat(ending.astype(np.int64), heads))])
        node = {
            "a": node_a.view(np.int64), "b": node_b.view(np.int64), "depth": np.full(len(heads), depth), "conv_id": members, "n_convs": count,
            "n_children": n_children, "n_leaves": np.add.reduceat(leaves[own], heads), "saved_tokens": np.add.reduceat(saved[own], heads), "last_bytes": last,
            "border": (tops == 0) | (own[np.append(heads[1:], len(own)) - 1] == len(convs) - 1),
            "ends": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(convs[own[ending]], pa.int64())),
        }
        if depth:
            above, above_heads, above_a, above_b, _ = levels[depth - 1]
            parent = np.searchsorted(above[above_heads], tops, side="right") - 1
            node |= {"parent_a": above_a[parent].view(np.int64), "parent_b": above_b[parent].view(np.int64)}
            node["parent_conv_id"] = np.minimum.reduceat(convs[above], above_heads)[parent]
            children[own] = 0
            children[tops] = 1
        yield node


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    convs, lengths, a, b, sizes = ([] for _ in range(5))
    for batch in batches:
        turns = batch.column("turns")
        each = turns.flatten()
        convs.append(batch.column("conv_id").to_numpy())
        lengths.append(turns.value_lengths().to_numpy().astype(np.int64))
        for into, name in ((a, "a"), (b, "b"), (sizes, "bytes")):
            into.append(each.field(name).to_numpy(zero_copy_only=False).astype(np.int64))
    names = [c.split()[0] for c in _NODE.split(", ")]
    if convs:
        for node in trie_nodes(*map(np.concatenate, (convs, lengths, a, b, sizes))):
            count = len(node["a"])
            columns = [pa.array(node[n], pa.int64()) if n in node else pa.nulls(count, pa.int64()) for n in names]
            whole = pa.RecordBatch.from_arrays([*columns, pa.array(node["border"]), node["ends"]], [*names, "border", "ends"])
            yield from (whole.slice(at, 10_000) for at in range(0, count, 10_000))


def _add_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each shared node's own corrections into those of its whole subtree."""
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    column = {n: table.column(n).to_numpy() for n in ("a", "b", "depth", "parts", "leaf_parts", "last_bytes", "n_children")}
    place = {key: i for i, key in enumerate(zip(column["a"].tolist(), column["b"].tolist()))}
    parent = np.array([place.get(key, -1) for key in zip(table.column("parent_a").to_pylist(), table.column("parent_b").to_pylist())])
    children = column["n_children"].copy()
    np.subtract.at(children, parent[parent >= 0], (column["parts"] - 1)[parent >= 0])  # counted once in each part
    leaves = (children == 0) - column["leaf_parts"]
    saved = (column["parts"] - 1) * column["last_bytes"]
    by_depth = np.argsort(column["depth"], kind="stable")
    for depth in np.split(by_depth, np.flatnonzero(np.diff(column["depth"][by_depth])) + 1)[:0:-1]:
        np.add.at(leaves, parent[depth], leaves[depth])
        np.add.at(saved, parent[depth], saved[depth])
    for name, found in (("n_children", children), ("more_leaves", leaves), ("more_saved", saved)):
        at = table.schema.get_field_index(name)
        table = table.set_column(at, name, pa.array(found, pa.int64()))
    yield from table.to_batches()


def conversation_trie(sequences: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns among ``sequences`` (see ``turn_sequences``), one row a node and piece of its ``ends``.

    * ``conv_id``, the smallest conversation that starts so, and ``depth``
      name a node; ``parent_conv_id`` with ``depth`` - 1 its parent (null at
      the root, which has depth 0 and no turn).
    * ``n_convs`` conversations start so; ``n_children`` nodes follow it;
      ``n_leaves`` nodes without followers lie in its subtree, itself included.
    * ``saved_tokens``: summed over its subtree, the bytes of a node's last
      text for each conversation but one, which need not be processed again.
    * ``ends``: the conversations that end here, ascending. A node that many
      end at has them in several rows, which agree in all other columns.
      ``piece`` numbers these in ascending order, from 0, and ``pieces`` is their number.

    Conversations without turns end at the root. No conversations give no
    rows. A task holds the turns' keys of its conversations (24 bytes each)
    and at least one whole conversation.
    """
    spark = sequences.sparkSession
    folder = run_dir(spark, "conversation_trie")
    sequences.select("conv_id", "turns").write.parquet(f"{folder}/sequences")
    stored = spark.read.parquet(f"{folder}/sequences")
    size = stored.agg(F.sum(F.size("turns") + F.lit(1).cast("long"))).first()[0] or 0
    shards = max(run_count(spark), size // _SHARD_TURNS)
    dealt = stored.repartitionByRange(shards, F.transform("turns", lambda t: F.struct(t["a"], t["b"])), "conv_id")
    dealt.mapInArrow(_shard_nodes, f"{_NODE}, border boolean, ends array<long>").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    key = ["a", "b"]
    shared = (
        parts.filter("border")
        .groupBy(*key)
        .agg(
            *[F.first(c).alias(c) for c in ("parent_a", "parent_b", "depth", "last_bytes")],
            F.count("*").alias("parts"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.count_if(F.col("n_children") == 0).alias("leaf_parts"),
            F.sort_array(F.collect_list(F.when(F.size("ends") > 0, F.get("ends", 0)))).alias("heads"),  # one for each task at most
        )
        .filter("parts > 1")
        .select("*", F.lit(0).cast("long").alias("more_leaves"), F.lit(0).cast("long").alias("more_saved"))
    )
    # Nodes over a border: at most the longest common beginning for each border between tasks.
    shared.coalesce(1).mapInArrow(_add_upwards, shared.schema).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    whole = shared.select(
        *key, "heads",
        *[F.col(c).alias(f"all_{c}") for c in ("conv_id", "n_convs", "n_children")],
        (F.col("n_leaves") + F.col("more_leaves")).alias("all_n_leaves"),
        (F.col("saved_tokens") + F.col("more_saved")).alias("all_saved_tokens"),
    )
    parents = shared.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("all_parent_conv_id"))
    totals = ["conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    head = F.get("ends", 0)
    return (
        parts.join(whole, key, "left")
        .join(parents, ["parent_a", "parent_b"], "left")
        # Of a node over a border, rows without ends go, unless none has any.
        .filter("heads is null or size(ends) > 0 or (size(heads) = 0 and conv_id = all_conv_id)")
        .select(
            "depth",
            *[F.coalesce(f"all_{c}", c).alias(c) for c in totals],
            "ends",
            F.when(F.size("heads") > 0, F.array_position("heads", head) - 1).otherwise(0).cast("long").alias("piece"),
            F.when(F.size("heads") > 0, F.size("heads")).otherwise(1).cast("long").alias("pieces"),
        )
    )


def digest_of_ends(nodes: DataFrame) -> DataFrame:
    """One row per node of ``conversation_trie``, its ``ends`` replaced by ``ends_sha256``.

    That is the SHA-256 of the conversations that end there, ascending and
    joined by commas. Ends in several rows are read one row after another.
    """
    node = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    listed = F.array_join(F.col("ends").cast("array<string>"), ",")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = hashlib.sha256()
        for batch in batches:
            piece, pieces = batch.column("piece").to_pylist(), batch.column("pieces").to_pylist()
            done = []
            for row, text in enumerate(batch.column("listed")):
                state.update(text.as_py().encode())
                if piece[row] == pieces[row] - 1:
                    done.append((row, state.hexdigest()))
                    state = hashlib.sha256()
                else:
                    state.update(b",")
            own = batch.select(node).take(pa.array([row for row, _ in done], pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array([d for _, d in done], pa.string())], [*node, "ends_sha256"])

    long = nodes.filter("pieces > 1").select(*node, "piece", "pieces", listed.alias("listed"))
    in_order = long.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece")
    digests = in_order.mapInArrow(digest, ", ".join(f"{c} long" for c in node) + ", ends_sha256 string")
    return nodes.filter("pieces = 1").select(*node, F.sha2(listed, 256).alias("ends_sha256")).unionByName(digests)
