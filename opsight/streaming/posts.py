"""Streaming jobs over a feed of JSON posts: trends, hashtag ingest, text and posts table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsight.functions.text import hashtags_in_text
from opsight.operators.filters import any_keyword
from opsight.operators.topk import top_k_per_group
from opsight.plans.posts import (
    english,
    entity_hashtags,
    first_deliveries,
    malformed,
    parse_posts,
    typed_posts,
    within_lateness,
)
from opsight.session import run_dir, table_path, use_utc
from opsight.sinks.streams import (
    BATCH_COL,
    first_batch,
    latest_by_key,
    not_stored,
    path_exists,
    print_rows,
    read_batches,
    run,
    upsert_partitions,
    write_batch,
)
from opsight.sources.streams import stream_table

# Rows are accepted up to LATENESS before arrival and LEAD after it, so a
# watermark this far behind the newest event time never drops an accepted
# row, while windows older than it are closed and their state released.
WATERMARK = "65 minutes"
# The change log is partitioned by the window's day so lookups prune to it.
DAY_COL = "window_day"
TUMBLING = "60 seconds"
TREND_K = 20
# Layouts of the batch-keyed outputs, so empty outputs read as empty tables.
TREND_SCHEMA = "window_start timestamp, tag string, count bigint, window_day date, batch_id bigint"
SKETCH_SCHEMA = "window_start timestamp, top array<struct<item: string, count: bigint>>, tags bigint, batch_id bigint"
TEXT_SCHEMA = "line_id bigint, text string, batch_id bigint"
POSTS_SCHEMA = (
    "post_id bigint, created_at timestamp, lang string, text string, user_id bigint, "
    "hashtags array<string>, received_at timestamp, line_id bigint, id_range int"
)
RANGE_COL = "id_range"


def trend_tags(lines: DataFrame) -> DataFrame:
    """``created_at`` and ``tag`` for every tag written in English posts within the lateness rule."""
    posts = parse_posts(lines)
    counted = posts.filter(english() & F.col("text").isNotNull() & F.coalesce(within_lateness(), F.lit(False)))
    return counted.select("created_at", F.explode(hashtags_in_text("text")).alias("tag"))


def post_stream(spark: SparkSession, path: str, keywords: Sequence[str] = (), max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed posts from JSON-line files landing under ``path``, keeping objects
    whose text holds any keyword ignoring case (all objects for no keyword)."""
    lines = stream_table(spark, path, max_files_per_trigger)
    posts = parse_posts(lines)
    return posts.filter(F.col("is_object") & any_keyword("text", list(keywords)))


def windowed_tag_counts(tags: DataFrame) -> DataFrame:
    """Running count per minute and tag (event time, watermarked)."""
    return (
        tags.withWatermark("created_at", WATERMARK)
        .groupBy(F.window("created_at", TUMBLING).alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), "tag", "count")
    )


def _starts(minutes: int) -> Column:
    """Starts of all windows of so many minutes, one beginning each minute, that hold the minute ``window_start``."""
    at = F.col("window_start")
    return F.explode(F.sequence(at - F.expr(f"INTERVAL {minutes - 1} MINUTES"), at, F.expr("INTERVAL 1 MINUTE")))


def sliding_counts(counts: DataFrame, minutes: int) -> DataFrame:
    """Counts per window of ``minutes`` minutes, one beginning each minute, from counts per minute."""
    if minutes == 1:
        return counts
    spread = counts.select(_starts(minutes).alias("window_start"), "tag", "count")
    return spread.groupBy("window_start", "tag").agg(F.sum("count").alias("count"))


def top_tags(counts: DataFrame, k: int = TREND_K) -> DataFrame:
    """The k tags with the highest counts per window, ranked 1..k (ties by tag)."""
    best = top_k_per_group(counts, ["window_start"], [F.desc("count"), F.asc("tag")], k)
    return best.select("window_start", "rank", "tag", "count")


def _trend_handler(changes: str, k: int, show, first: int, minutes: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(DAY_COL, F.to_date("window_start"))
        if show is None:
            write_batch(batch, changes, first + batch_id, partition_by=[DAY_COL])
            return
        batch = batch.persist()  # written, then read again for the report
        write_batch(batch, changes, first + batch_id, partition_by=[DAY_COL])
        spark = batch.sparkSession
        touched = batch.select(_starts(minutes).alias("window_start")).distinct()
        near = F.explode(F.array(*(F.to_date(F.col("window_start") + F.expr(f"INTERVAL {m} MINUTES")) for m in (0, minutes - 1))))
        days = [r[0] for r in touched.select(near).distinct().collect()]  # days with a touched window
        # Only the folders of those days are listed and read.
        folders = [f for f in (f"{changes}/{DAY_COL}={day}" for day in days) if path_exists(spark, f)]
        if folders:
            log = spark.read.schema(TREND_SCHEMA).option("basePath", changes).parquet(*folders)
            counts = latest_by_key(log, ["window_start", "tag"]).drop(DAY_COL)
            current = sliding_counts(counts, minutes).join(touched, "window_start", "left_semi").persist()
            show(top_tags(current, k))
            show(current.groupBy("window_start").agg(F.count(F.lit(1)).alias("tags")))
            current.unpersist()
        batch.unpersist()

    return handle


def run_trending(
    lines: DataFrame,
    changes: str,
    checkpoint: str,
    minutes: int = 1,
    k: int = TREND_K,
    trigger_seconds: int | None = 60,
    show=print_rows,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain tag counts per minute and print each touched window's top k and distinct tags.

    Counts are emitted in update mode and kept in a change log keyed by
    micro-batch; the current count of a (minute, tag) is its newest entry.
    Windows of several ``minutes`` begin each minute and are summed from
    these counts. ``show`` gets the report as DataFrames; None reports
    nothing. With a new checkpoint the stream must read its source from the
    start, as its counts replace the stored ones.
    """
    first = first_batch(lines.sparkSession, checkpoint, changes)
    counts = windowed_tag_counts(trend_tags(lines))
    writer = counts.writeStream.outputMode("update").foreachBatch(_trend_handler(changes, k, show, first, minutes))
    return run(writer, checkpoint, trigger_seconds, state_partitions)


def current_counts(spark: SparkSession, changes: str) -> DataFrame:
    """The current count of every (window, tag) in a trend change log."""
    return latest_by_key(read_batches(spark, changes, TREND_SCHEMA), ["window_start", "tag"]).drop(DAY_COL)


def run_trending_sketch(
    lines: DataFrame, changes: str, checkpoint: str, k: int = TREND_K, tracked: int = 1024, rsd: float = 0.01,
    trigger_seconds: int | None = 60, state_partitions: int | None = None,
) -> StreamingQuery:
    """Per-window heavy hitters and distinct tag estimates in bounded memory.

    Each window keeps a frequent-items sketch of ``tracked`` counters and a
    HyperLogLog++ register set instead of one counter per tag.
    """
    first = first_batch(lines.sparkSession, checkpoint, changes)
    tags = trend_tags(lines).withWatermark("created_at", WATERMARK)
    summary = tags.groupBy(F.window("created_at", TUMBLING).alias("w")).agg(
        F.expr(f"approx_top_k(tag, {k}, {tracked})").alias("top"),
        F.approx_count_distinct("tag", rsd).alias("tags"),
    )
    rows = summary.select(F.col("w.start").alias("window_start"), "top", "tags")
    writer = rows.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, changes, first + i))
    return run(writer, checkpoint, trigger_seconds, state_partitions)


def run_hashtag_ingest(
    spark: SparkSession, lines: DataFrame, table: str, checkpoint: str, trigger_seconds: int | None = 120
) -> StreamingQuery:
    """Append one row per hashtag entity of each English post to a catalog table.

    The table sink commits each micro-batch once, recorded in the
    checkpoint, so a restart neither loses nor repeats rows.
    """
    posts = parse_posts(lines)
    rows = posts.filter(english()).select(
        "line_id",
        F.posexplode(entity_hashtags()).alias("tag_pos", "hashtag"),
        "created_at",
        "text",
    ).select("line_id", F.col("tag_pos").cast("int"), "created_at", "hashtag", "text")
    writer = rows.writeStream.outputMode("append").format("parquet")
    w = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds:
        return w.trigger(processingTime=f"{trigger_seconds} seconds").toTable(table)
    query = w.trigger(availableNow=True).toTable(table)
    query.awaitTermination()
    return query


def run_post_text(
    lines: DataFrame, keywords: Sequence[str], out: str, checkpoint: str, trigger_seconds: int | None = 30, show=print_rows
) -> StreamingQuery:
    """Print and store the text of posts holding any keyword (ignoring case); no keyword matches all.

    ``show`` gets each micro-batch; None prints nothing.
    """
    posts = parse_posts(lines)
    rows = posts.filter(F.col("is_object") & any_keyword("text", list(keywords))).select("line_id", "text")

    first = first_batch(lines.sparkSession, checkpoint, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = not_stored(batch, out, first).persist()  # printed, then written
        if show:
            show(batch)
        write_batch(batch, out, first + batch_id)
        batch.unpersist()

    return run(rows.writeStream.foreachBatch(handle), checkpoint, trigger_seconds)


def run_post_ingest(
    lines: DataFrame, table: str, quarantine: str, checkpoint: str, trigger_seconds: int | None = 60, range_width: int = 1 << 46
) -> StreamingQuery:
    """Keep a posts table with one row per post id, the first delivery winning.

    The table is partitioned by ranges of ``range_width`` ids. Each
    micro-batch rewrites only the ranges that it has ids of, keeping of
    stored and new deliveries the earliest, in whatever order they come. The
    default suits ids that grow with time in steps of 2 ** 22 a millisecond
    (five ranges a day). Bad lines go to the quarantine folder. Neither a
    retry nor a new checkpoint stores an id or a bad line twice.
    """
    first = first_batch(lines.sparkSession, checkpoint, quarantine)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the parsed lines. The raw text is cached only for the lines that go to quarantine.
        parsed = parse_posts(batch).withColumn("json", F.when(~F.col("is_post"), F.col("json"))).drop("is_object", "created_at_raw").persist()
        posts = typed_posts(parsed).withColumn(RANGE_COL, F.floor(F.col("post_id") / range_width).cast("int"))
        upsert_partitions(
            batch.sparkSession, posts, table, ["post_id"], RANGE_COL, f"{checkpoint}/staging/{batch_id}", keep=first_deliveries
        )
        write_batch(not_stored(malformed(parsed), quarantine, first), quarantine, first + batch_id)
        parsed.unpersist()

    return run(lines.writeStream.foreachBatch(handle), checkpoint, trigger_seconds)


# --------------------------------------------------------------------------- replay forms

def _parallelism(spark: SparkSession) -> int:
    # A replay sizes its state to the cluster's cores, not to the session's
    # default shuffle width.
    return spark.sparkContext.defaultParallelism


def _replay_source(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, table_path(data_dir, "post_lines"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "trending_hashtags")
    run_trending(_replay_source(spark, data_dir), f"{base}/changes", f"{base}/checkpoint", trigger_seconds=None,
                 state_partitions=_parallelism(spark))
    return top_tags(current_counts(spark, f"{base}/changes"))


def trending_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "trending_distinct_tags")
    run_trending(_replay_source(spark, data_dir), f"{base}/changes", f"{base}/checkpoint", trigger_seconds=None,
                 state_partitions=_parallelism(spark))
    return current_counts(spark, f"{base}/changes").groupBy("window_start").agg(F.count(F.lit(1)).alias("tags"))


def trending_hashtags_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "trending_hashtags_sliding")
    run_trending(
        _replay_source(spark, data_dir), f"{base}/changes", f"{base}/checkpoint",
        minutes=10, trigger_seconds=None, state_partitions=_parallelism(spark),
    )
    return top_tags(sliding_counts(current_counts(spark, f"{base}/changes"), 10))


def _sketches(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    base = run_dir(spark, job)
    run_trending_sketch(_replay_source(spark, data_dir), f"{base}/changes", f"{base}/checkpoint", trigger_seconds=None,
                        state_partitions=_parallelism(spark))
    return latest_by_key(read_batches(spark, f"{base}/changes", SKETCH_SCHEMA), ["window_start"])


def trending_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sketches(spark, data_dir, "trending_hashtags_approx")
    return s.select("window_start", F.explode("top").alias("t")).select(
        "window_start", F.col("t.item").alias("tag"), F.col("t.count").cast("double").alias("approx_count")
    )


def trending_distinct_tags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sketches(spark, data_dir, "trending_distinct_tags_approx")
    return s.select("window_start", F.col("tags").cast("double").alias("tags"))


def hashtag_ingest(spark: SparkSession, data_dir: str, database: str = "social") -> DataFrame:
    base = run_dir(spark, "hashtag_ingest")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}/{database}.db'")
    table = f"{database}.hashtag_rows_{base.rsplit('/', 1)[-1][:12]}"
    run_hashtag_ingest(spark, _replay_source(spark, data_dir), table, f"{base}/checkpoint", trigger_seconds=None)
    return spark.table(table)


def post_stream_text(spark: SparkSession, data_dir: str, keywords: Sequence[str] = ()) -> DataFrame:
    base = run_dir(spark, "post_stream_text")
    run_post_text(_replay_source(spark, data_dir), keywords, f"{base}/out", f"{base}/checkpoint", trigger_seconds=None)
    return read_batches(spark, f"{base}/out", TEXT_SCHEMA).drop(BATCH_COL)


def post_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "post_ingest")
    run_post_ingest(_replay_source(spark, data_dir), f"{base}/posts", f"{base}/quarantine", f"{base}/checkpoint", trigger_seconds=None)
    return read_batches(spark, f"{base}/posts", POSTS_SCHEMA).drop(RANGE_COL)
