"""Micro-batch sinks that stay correct when a batch is retried.

``foreachBatch`` gives at-least-once delivery: after a failure the last
batch runs again with the same id. Every writer here keys its output by
that id or by the rows' own keys, so a retry rewrites rather than adds.
A stream that starts again with a new checkpoint counts its batches from 0;
``first_batch`` lets it go on after the batches that are stored already.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COL = "batch_id"


def write_batch(
    df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Write one micro-batch to its own ``batch_id=N`` partitions, replacing any earlier attempt.

    ``partition_by`` adds leading partition columns (for example the day of
    a window) so that readers can prune to the part of the log they need.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)  # few files per partition value; busy values are split
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .format(fmt)
        .save(path)
    )


def write_batch_text(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a one-column text batch to ``path/batch_id=N`` (UTF-8), replacing an earlier attempt."""
    df.write.mode("overwrite").text(f"{path}/{BATCH_COL}={batch_id}")


def _exists(spark: SparkSession, path: str, fmt: str = "text") -> bool:
    try:
        spark.read.format(fmt).load(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest batch number stored below ``path``, in any format; -1 if there is none."""
    if not _exists(spark, path, "binaryFile"):
        return -1
    files = spark.read.format("binaryFile").load(path)  # one row a file; contents are not read
    last = files.agg(F.max(BATCH_COL)).first()[0] if BATCH_COL in files.columns else None
    return -1 if last is None else last


def first_batch(spark: SparkSession, checkpoint: str, *outputs: str) -> int:
    """The number under which a stream stores its first micro-batch in ``outputs``.

    It is 0 for new outputs. With a new checkpoint on outputs that another
    stream has written to, it follows that stream's last batch, so nothing
    stored is overwritten. It is kept in the checkpoint folder for restarts.
    One stream at a time may write to an output.
    """
    kept = f"{checkpoint}/first_batch"
    if path_exists(spark, kept):
        return spark.read.parquet(kept).first()[0]
    if _exists(spark, f"{checkpoint}/metadata"):  # started before such numbers were kept
        return 0
    first = 1 + max(last_batch(spark, path) for path in outputs)
    spark.range(first, first + 1, 1, 1).write.mode("overwrite").parquet(kept)
    return first


def not_stored(batch: DataFrame, path: str, first: int, key: str = "line_id") -> DataFrame:
    """The rows of ``batch`` that no earlier stream (batches below ``first``) has stored in ``path``."""
    if not first or not path_exists(batch.sparkSession, path):
        return batch
    stored = read_batches(batch.sparkSession, path).filter(F.col(BATCH_COL) < first)
    return batch.join(stored.select(key), key, "left_anti").select(*batch.columns)


def print_rows(df: DataFrame) -> None:
    """Print every row, in the tasks that hold them, so that nothing is collected."""

    def show(rows) -> None:  # shipped with the job
        for row in rows:
            print(*row, sep="\t", flush=True)

    df.foreachPartition(show)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (with their ``batch_id``).

    With a ``schema`` (DDL, ``batch_id`` included) a log that no batch has
    written to yet reads as empty instead of failing.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in a change log written batch by batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL))
    return changes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", BATCH_COL)


UPTO_COL = "upto"


def compact(spark: SparkSession, changes: str, keys: Sequence[str], base: str, schema: str | None = None) -> int | None:
    """Fold a change log into a snapshot of the newest row per key.

    The snapshot is written to ``base/upto=N`` where N is the last batch it
    covers; nothing is deleted. Readers then combine the newest snapshot
    with the batches after it (``read_current``), so their cost no longer
    grows with the whole history. Returns N, or None for an empty log.
    """
    log = read_batches(spark, changes, schema)
    last = log.agg(F.max(BATCH_COL)).first()[0]
    if last is None:
        return None
    if path_exists(spark, base):
        log = read_current(spark, changes, keys, base, schema, keep_batch=True)
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL))
    newest = log.filter(F.col(BATCH_COL) <= last).withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    newest.write.mode("errorifexists").parquet(f"{base}/{UPTO_COL}={last}")
    return last


def read_current(
    spark: SparkSession,
    changes: str,
    keys: Sequence[str],
    base: str | None = None,
    schema: str | None = None,
    keep_batch: bool = False,
) -> DataFrame:
    """The newest row per key: the latest snapshot (if any) plus later batches of the log."""
    log = read_batches(spark, changes, schema)
    if base is not None and path_exists(spark, base):
        upto = spark.read.parquet(base).agg(F.max(UPTO_COL)).first()[0]
        snapshot = spark.read.parquet(f"{base}/{UPTO_COL}={upto}")
        log = snapshot.unionByName(log.filter(F.col(BATCH_COL) > upto))
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL))
    newest = log.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    return newest if keep_batch else newest.drop(BATCH_COL)


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except Exception as err:  # the folder does not exist yet or holds no data
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except Exception as err:  # the marker is absent
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_col: str,
    staging: str,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Replace rows of ``table`` by key with ``updates``, rewriting only touched partitions.

    The touched partitions are rebuilt (existing rows minus updated keys,
    plus the updates) into ``staging`` and then swapped in with a dynamic
    partition overwrite. ``staging`` must be unique to the micro-batch: if
    a retry finds it committed, the swap is redone from it rather than from
    a table the failed attempt may have half replaced. Running the same
    update twice therefore gives the same table. ``keep`` picks the rows to
    keep from stored rows and updates together, instead of replacing by key;
    the updates may then hold a key several times. ``updates`` is read more
    than once, so the caller caches what is costly to compute.
    """
    if not committed(spark, staging):
        if not path_exists(spark, table):
            # The folder may be left from an interrupted attempt, so it may exist without data.
            rows = keep(updates) if keep else updates
            first = rows.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            first.partitionBy(partition_col).parquet(table)
            return
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]  # one row per partition value
        if not touched:
            return
        current = spark.read.parquet(table).filter(F.col(partition_col).isin(touched))
        if keep:
            merged = keep(current.unionByName(updates.select(*current.columns)))
        else:
            kept = current.join(updates.select(*keys), list(keys), "left_anti")
            merged = kept.unionByName(updates.select(*current.columns))
        # Rebalancing by partition value writes few files per touched partition
        # and splits a partition that holds a large share of the rows.
        merged.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    columns = spark.read.parquet(table).columns
    (
        spark.read.parquet(staging)
        .select(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table)
    )


def preview_stream(stream: DataFrame, checkpoint: str, rows: int = 20, trigger_seconds: int | None = None) -> StreamingQuery:
    """Print each micro-batch of a stream to the console."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    return run(writer, checkpoint, trigger_seconds)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# State kept in RocksDB on local disk (with changelog checkpoints) instead
# of on the JVM heap; suited to large keyed state.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(start_fn, state_partitions: int | None = None, state_provider: str | None = None):
    """Call ``start_fn`` with the given state partition count and provider in effect.

    A stateful query keeps the partition count and provider it first
    started with for the life of its checkpoint; this sets them for the job
    without changing the session's settings for anything else.
    """
    wanted = {}
    if state_partitions:
        wanted[SHUFFLE_PARTITIONS] = str(state_partitions)
    if state_provider:
        wanted[STATE_PROVIDER] = state_provider
    if not wanted:
        return start_fn()
    spark = SparkSession.active()
    previous = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        return start_fn()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_seconds: int | None = None,
    state_partitions: int | None = None,
    state_provider: str | None = None,
) -> StreamingQuery:
    """Start a stream with a checkpoint.

    With ``trigger_seconds`` it runs a micro-batch at that interval until
    stopped; without, it processes everything available in as many batches
    as the source limits allow and stops (a replay or catch-up run).
    ``state_partitions`` and ``state_provider`` configure the state of a new
    stateful query (see ``start``); a restarted query keeps what its
    checkpoint records.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds:
        return start(
            lambda: w.trigger(processingTime=f"{trigger_seconds} seconds").start(), state_partitions, state_provider
        )
    query = start(lambda: w.trigger(availableNow=True).start(), state_partitions, state_provider)
    query.awaitTermination()
    return query
