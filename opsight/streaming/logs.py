"""Streaming jobs over application log lines: search, tail and per-minute level counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsight.operators.filters import keyword_match, level_match
from opsight.plans.logs import (
    DEFAULT_END,
    DEFAULT_KEYWORD,
    DEFAULT_LEVEL,
    DEFAULT_START,
    INCIDENT_GAP_MINUTES,
    _ts_literal,
    error_lines,
    error_moments,
    in_time,
    join_incidents,
    line_time,
    parsed_levels,
    typed_lines,
)
from opsight.session import run_dir, table_path, use_utc
from opsight.sinks.streams import BATCH_COL, first_batch, last_batch, latest_by_key, not_stored, print_rows, read_batches, run, write_batch, write_batch_text
from opsight.sources.streams import stream_table

WATERMARK = "65 minutes"
SEARCH_METRICS = "log_search"
# Layouts of the batch-keyed outputs, so empty outputs read as empty tables.
LINES_SCHEMA = "line_id bigint, line string, batch_id bigint"
COUNTS_SCHEMA = "level_lines bigint, matched bigint, rejected bigint, batch_id bigint"
TAIL_SCHEMA = "line_id bigint, file_name string, line string, batch_id bigint"
LOG_SCHEMA = "node string, logged_at timestamp, level string, message string, frames array<string>, day date, batch_id bigint"
QUARANTINE_SCHEMA = "file_name string, line string, batch_id bigint"
ERROR_SCHEMA = "line_id bigint, node string, event_ts timestamp, pattern string, batch_id bigint"
INCIDENT_SCHEMA = "node string, started_at timestamp, ended_at timestamp, lines bigint, patterns array<string>, day date, batch_id bigint"
LEVEL_SCHEMA = "window_start timestamp, level string, lines bigint, batch_id bigint"


def run_log_search(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    level: str = DEFAULT_LEVEL,
    keyword: str = DEFAULT_KEYWORD,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    trigger_seconds: int | None = 120,
) -> StreamingQuery:
    """Filter a log stream by level, time range and keyword and store the matches.

    Per micro-batch it writes the matching lines as UTF-8 text
    (``out/text``) and as rows with their line id (``out/matches``), the
    level-matching lines whose time cannot be read (``out/rejects``), and
    one row of counts (``out/batch_counts``). The same counts are also
    published as observed metrics named ``log_search`` in the query
    progress. Every write is keyed by the batch id, so a restart from the
    checkpoint neither loses nor repeats lines. A new checkpoint adds only
    lines that are not stored yet.
    """
    first = first_batch(lines.sparkSession, checkpoint, f"{out}/text", f"{out}/batch_counts")
    ts = line_time()
    leveled = lines.filter(level_match("line", level)).withColumn("_ts", ts)
    in_range = (F.col("_ts") > _ts_literal(start)) & (F.col("_ts") < _ts_literal(end))
    hit = in_range & (keyword_match("line", keyword) if keyword else F.lit(True))
    flagged = leveled.withColumn("_match", F.coalesce(hit, F.lit(False))).withColumn("_reject", F.col("_ts").isNull())
    observed = flagged.observe(
        SEARCH_METRICS,
        F.count(F.lit(1)).alias("level_lines"),
        F.count_if("_match").alias("matched"),
        F.count_if("_reject").alias("rejected"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch, batch_id = batch.persist(), first + batch_id
        matches = not_stored(batch.filter("_match").select("line_id", "line"), f"{out}/matches", first)
        write_batch_text(matches.select("line"), f"{out}/text", batch_id)
        write_batch(matches, f"{out}/matches", batch_id)
        rejects = not_stored(batch.filter("_reject").select("line_id", "line"), f"{out}/rejects", first)
        write_batch(rejects, f"{out}/rejects", batch_id)
        counts = batch.agg(
            F.count(F.lit(1)).alias("level_lines"),
            F.count_if("_match").alias("matched"),
            F.count_if("_reject").alias("rejected"),
        )
        write_batch(counts, f"{out}/batch_counts", batch_id)
        batch.unpersist()

    return run(observed.writeStream.foreachBatch(handle), checkpoint, trigger_seconds)


def run_log_tail(
    lines: DataFrame, out: str, checkpoint: str, keyword: str = "info", trigger_seconds: int | None = 60, show=print_rows
) -> StreamingQuery:
    """Print and write the lines of newly arrived log files that mention the keyword.

    ``show`` gets each micro-batch; None prints nothing.
    """
    first = first_batch(lines.sparkSession, checkpoint, f"{out}/text")
    rows = lines.filter(keyword_match("line", keyword)).select("line_id", "file_name", "line")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch, batch_id = not_stored(batch, f"{out}/rows", first).persist(), first + batch_id  # printed and written twice
        if show:
            show(batch)
        write_batch_text(batch.select("line"), f"{out}/text", batch_id)
        write_batch(batch, f"{out}/rows", batch_id)
        batch.unpersist()

    return run(rows.writeStream.foreachBatch(handle), checkpoint, trigger_seconds)


def run_level_counts(
    lines: DataFrame, changes: str, checkpoint: str, trigger_seconds: int | None = 60, state_partitions: int | None = None
) -> StreamingQuery:
    """Lines per level in one-minute event-time windows, kept current in a change log."""
    rows = in_time(parsed_levels(lines)).withWatermark("event_ts", WATERMARK)
    counts = (
        rows.groupBy(F.window("event_ts", "60 seconds").alias("w"), "level")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), "level", "lines")
    )
    first = first_batch(lines.sparkSession, checkpoint, changes)
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, changes, first + i))
    return run(writer, checkpoint, trigger_seconds, state_partitions)


def run_log_ingest(lines: DataFrame, out: str, checkpoint: str, trigger_seconds: int | None = 60) -> StreamingQuery:
    """Load text log files into a typed table (``out/log``, by day) and unreadable lines into ``out/quarantine``.

    ``lines`` has ``value``, ``file_path`` and ``file_name``. A micro-batch
    holds whole files; when both tables have its lines, its files are listed
    in ``out/files``. Read the tables with ``read_log_table`` and
    ``read_quarantine``, which leave out batches that were never finished.
    A restart goes on where the checkpoint ends; with a new checkpoint,
    files that are listed already are skipped.
    """
    spark = lines.sparkSession
    first = first_batch(spark, checkpoint, f"{out}/log", f"{out}/quarantine", f"{out}/files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch, batch_id = not_stored(batch, f"{out}/files", first, "file_path"), first + batch_id
        batch = batch.persist()
        typed = typed_lines(batch.withColumnRenamed("value", "line"))
        readable = typed.filter("log is not null").select("log.*", F.to_date("log.logged_at").alias("day"))
        write_batch(readable, f"{out}/log", batch_id, partition_by=["day"])
        write_batch(typed.filter("log is null").select("file_name", "line"), f"{out}/quarantine", batch_id)
        write_batch(batch.select("file_path").distinct(), f"{out}/files", batch_id)
        batch.unpersist()

    return run(lines.writeStream.foreachBatch(handle), checkpoint, trigger_seconds)


def _finished(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    finished = read_batches(spark, f"{out}/files", "file_path string, batch_id bigint").select(BATCH_COL).distinct()
    return read_batches(spark, f"{out}/{table}", schema).join(finished, BATCH_COL, "left_semi").drop(BATCH_COL)


def read_log_table(spark: SparkSession, out: str) -> DataFrame:
    """The lines that ``run_log_ingest`` has loaded."""
    return _finished(spark, out, "log", LOG_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The lines that ``run_log_ingest`` could not read, unchanged."""
    return _finished(spark, out, "quarantine", QUARANTINE_SCHEMA)


def run_log_incidents(
    lines: DataFrame, out: str, checkpoint: str, gap_minutes: int = INCIDENT_GAP_MINUTES, trigger_seconds: int | None = 60
) -> StreamingQuery:
    """Keep the incidents of every node current: ERROR lines at most ``gap_minutes`` apart.

    Each micro-batch stores its error lines (``out/lines``), joins them with
    the incidents near them and logs what changed (``out/incidents``, by the
    day an incident ends). A late line can extend an incident, give it an
    earlier start or join two; incidents that this replaces are logged with
    0 lines. ``current_incidents`` gives the result, which does not depend
    on the order of arrival. With a new checkpoint, lines that are stored
    already are left out.
    """
    spark = lines.sparkSession
    first = first_batch(spark, checkpoint, f"{out}/lines", f"{out}/incidents")
    unmerged = range(last_batch(spark, f"{out}/incidents") + 1, last_batch(spark, f"{out}/lines") + 1)
    for batch_id in unmerged:  # stored just before a stop
        _merge_incidents(spark, out, batch_id, gap_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(not_stored(error_lines(batch), f"{out}/lines", first), f"{out}/lines", first + batch_id)
        _merge_incidents(spark, out, first + batch_id, gap_minutes)

    return run(lines.writeStream.foreachBatch(handle), checkpoint, trigger_seconds)


def _merge_incidents(spark: SparkSession, out: str, batch_id: int, gap_minutes: int) -> None:
    """Join the error lines of one stored batch with the incidents of earlier ones, and log the changes."""
    moments = error_moments(read_batches(spark, f"{out}/lines", ERROR_SCHEMA).filter(F.col(BATCH_COL) == batch_id)).persist()
    day = moments.agg(F.to_date(F.min("started_at") - F.expr(f"INTERVAL {gap_minutes} MINUTES"))).first()[0]
    if day is not None:
        # An incident's end only moves forward, so its newest row is never on an earlier day than older ones.
        logged = read_batches(spark, f"{out}/incidents", INCIDENT_SCHEMA).filter((F.col(BATCH_COL) < batch_id) & (F.col("day") >= F.lit(day)))
        known = latest_by_key(logged.drop("day"), ["node", "started_at"]).filter("lines > 0").persist()
        joined = join_incidents(known.unionByName(moments), gap_minutes).persist()
        changed = joined.join(known, ["node", "started_at", "lines"], "left_anti")
        replaced = known.join(joined, ["node", "started_at"], "left_anti").withColumn("lines", F.lit(0).cast("long"))
        changes = changed.unionByName(replaced).withColumn("day", F.to_date("ended_at"))
        write_batch(changes, f"{out}/incidents", batch_id, partition_by=["day"])
        joined.unpersist()
        known.unpersist()
    moments.unpersist()


def current_incidents(spark: SparkSession, out: str) -> DataFrame:
    """All incidents as they stand: ``node``, ``started_at``, ``ended_at``, ``lines`` and ``patterns``."""
    logged = read_batches(spark, f"{out}/incidents", INCIDENT_SCHEMA).drop("day")
    return latest_by_key(logged, ["node", "started_at"]).filter("lines > 0")


# --------------------------------------------------------------------------- replay forms

def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, table_path(data_dir, "log_lines"))


def _search(spark: SparkSession, data_dir: str) -> str:
    base = run_dir(spark, "log_search")
    run_log_search(_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint", trigger_seconds=None)
    return f"{base}/out"


def log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batches(spark, f"{_search(spark, data_dir)}/matches", LINES_SCHEMA).drop(BATCH_COL)


def log_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = read_batches(spark, f"{_search(spark, data_dir)}/batch_counts", COUNTS_SCHEMA)
    return counts.select(BATCH_COL, "level_lines", "matched", "rejected")


def log_tail(spark: SparkSession, data_dir: str, keyword: str = "info") -> DataFrame:
    base = run_dir(spark, "log_tail")
    run_log_tail(_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint", keyword, trigger_seconds=None)
    return read_batches(spark, f"{base}/out/rows", TAIL_SCHEMA).drop(BATCH_COL)


def log_level_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "log_level_counts")
    run_level_counts(
        _source(spark, data_dir), f"{base}/changes", f"{base}/checkpoint", trigger_seconds=None,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return latest_by_key(read_batches(spark, f"{base}/changes", LEVEL_SCHEMA), ["window_start", "level"])


def log_incidents(spark: SparkSession, data_dir: str, gap_minutes: int = INCIDENT_GAP_MINUTES) -> DataFrame:
    """The incidents of every node after a replay of all log lines."""
    base = run_dir(spark, "log_incidents")
    run_log_incidents(_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint", gap_minutes, trigger_seconds=None)
    return current_incidents(spark, f"{base}/out")
