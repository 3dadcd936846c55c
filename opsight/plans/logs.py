"""Application log lines: level, time-range and keyword search, and summaries.

A log line is ``yyyy-MM-dd HH:mm:ss<TAB>level<TAB>message``. Raw input:
``log_lines(line_id, received_at, file_name, line)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.parsing import field, parse_once, split_fields, strict_seconds_ts
from opsight.operators.filters import keyword_match, level_match
from opsight.operators.topk import top_k
from opsight.session import use_utc
from opsight.sources.batch import read_table

DEFAULT_LEVEL = "error"
DEFAULT_KEYWORD = "timeout"
DEFAULT_START = dt.datetime(2024, 3, 5, 0, 0, 0)
DEFAULT_END = dt.datetime(2024, 3, 20, 0, 0, 0)
# Log lines count for per-minute windows when stamped no more than this
# long before arrival and no more than the lead after it.
LATENESS = "60 minutes"
LEAD = "5 minutes"
INCIDENT_GAP_MINUTES = 30
_SPACE_EDGES = r"^\s+|\s+\z"


def line_time(line: Column | str = "line") -> Column:
    """The text before the first tab (the whole line if none) as a strict second timestamp."""
    c = F.col(line) if isinstance(line, str) else line
    return strict_seconds_ts(F.substring_index(c, "\t", 1))


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def search(
    lines: DataFrame,
    level: str = DEFAULT_LEVEL,
    keyword: str = DEFAULT_KEYWORD,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
) -> DataFrame:
    """Lines of the level (anywhere in the line, any case) stamped strictly inside (start, end)
    and holding the keyword ignoring case; an empty keyword matches every line."""
    ts = line_time()
    cond = level_match("line", level) & (ts > _ts_literal(start)) & (ts < _ts_literal(end))
    if keyword:
        cond = cond & keyword_match("line", keyword, ignore_case=True)
    return lines.filter(F.coalesce(cond, F.lit(False)))


def search_rejects(lines: DataFrame, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Lines of the level whose timestamp cannot be read; the search drops and counts them."""
    return lines.filter(level_match("line", level) & line_time().isNull())


def tail(lines: DataFrame, keyword: str = "info") -> DataFrame:
    """Lines that mention the keyword ignoring case."""
    return lines.filter(keyword_match("line", keyword, ignore_case=True))


def parsed_levels(lines: DataFrame) -> DataFrame:
    """Lines with at least three tab-separated fields, their event time and upper-cased level."""
    split = lines.select("*", split_fields("line", "\t").alias("_f"))
    f = F.col("_f")
    parsed = parse_once(
        split,
        lines.columns,
        [
            strict_seconds_ts(field(f, 0)).alias("event_ts"),
            F.upper(F.regexp_replace(field(f, 1), _SPACE_EDGES, "")).alias("level"),
            field(f, 2).alias("message"),
            F.size(f).alias("_fields"),
        ],
    )
    return parsed.filter(F.col("_fields") >= 3)


def in_time(lines: DataFrame) -> DataFrame:
    """Rows stamped no earlier than arrival minus the lateness and no later than arrival plus the lead."""
    ts, rcv = F.col("event_ts"), F.col("received_at")
    return lines.filter(
        ts.isNotNull() & (ts >= rcv - F.expr(f"INTERVAL {LATENESS}")) & (ts <= rcv + F.expr(f"INTERVAL {LEAD}"))
    )


def level_counts_per_minute(lines: DataFrame) -> DataFrame:
    """Lines per level in 60-second tumbling windows of event time."""
    rows = in_time(parsed_levels(lines))
    return (
        rows.groupBy(F.window("event_ts", "60 seconds").alias("w"), "level")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), "level", "lines")
    )


def message_pattern(message: Column) -> Column:
    """The message up to the first ' | ', trimmed, with every run of digits replaced by '#'."""
    head = F.substring_index(message, " | ", 1)
    return F.regexp_replace(F.regexp_replace(head, _SPACE_EDGES, ""), "[0-9]+", "#")


def top_error_patterns(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent ERROR message patterns, ties by pattern."""
    errors = parsed_levels(lines).filter(F.col("level") == "ERROR")
    counts = errors.groupBy(message_pattern(F.col("message")).alias("pattern")).agg(F.count(F.lit(1)).alias("lines"))
    return top_k(counts, [F.desc("lines"), F.asc("pattern")], k).select("rank", "pattern", "lines")


def node_name(file_name: Column) -> Column:
    """The node that wrote a log file: its name up to the last '-', or all of it."""
    return F.regexp_replace(file_name, r"-[^-]*\z", "")


def typed_lines(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``line`` of every row, with ``log``, its typed fields; null if it cannot be read.

    A readable line has three tab-separated fields or more, the first a real
    time. ``log`` holds ``node``, ``logged_at``, ``level``, ``message`` and
    ``frames``, the stack trace that follows the message, divided by ' | '.
    """
    trim = lambda text: F.regexp_replace(text, _SPACE_EDGES, "")
    rest = F.substring("line", F.length(F.substring_index("line", "\t", 2)) + 2, F.length("line"))
    parts = F.transform(F.split(rest, r" \| ", -1), trim)
    level = field(split_fields("line", "\t"), 1)
    parsed = parse_once(
        lines.select("file_name", "line"),
        ["file_name", "line"],
        [
            (F.size(split_fields("line", "\t")) >= 3).alias("_whole"),
            line_time().alias("logged_at"),
            F.upper(trim(level)).alias("level"),
            parts.alias("_parts"),
        ],
    )
    frames = F.filter(F.slice("_parts", 2, F.greatest(F.size("_parts") - 1, F.lit(0))), lambda frame: frame != "")
    log = F.struct(node_name(F.col("file_name")).alias("node"), "logged_at", "level", F.get("_parts", 0).alias("message"), frames.alias("frames"))
    return parsed.select("file_name", "line", F.when(F.col("_whole") & F.col("logged_at").isNotNull(), log).alias("log"))


def error_lines(lines: DataFrame) -> DataFrame:
    """ERROR lines that arrived in time: ``line_id``, ``node``, ``event_ts`` and ``pattern``."""
    errors = in_time(parsed_levels(lines)).filter(F.col("level") == "ERROR")
    return errors.select("line_id", node_name(F.col("file_name")).alias("node"), "event_ts", message_pattern(F.col("message")).alias("pattern"))


def error_moments(errors: DataFrame) -> DataFrame:
    """``error_lines`` as incidents of one moment: ``node``, ``started_at``, ``ended_at``, ``lines`` and ``patterns``.

    A node has at most one row a second, however many lines it writes.
    """
    moments = errors.groupBy("node", F.col("event_ts").alias("started_at")).agg(F.count(F.lit(1)).alias("lines"), F.collect_set("pattern").alias("patterns"))
    return moments.select("node", "started_at", F.col("started_at").alias("ended_at"), "lines", "patterns")


def join_incidents(parts: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES) -> DataFrame:
    """Put incidents of a node together that lie at most ``gap_minutes`` apart.

    ``parts`` may hold single moments and longer incidents, in any order.
    """
    in_order = Window.partitionBy("node").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_seconds("started_at") - F.unix_seconds(before) > 60 * gap_minutes, F.lit(True))
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn("_number", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("node", "_number")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("lines").alias("lines"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("patterns")))).alias("patterns"),
        )
        .drop("_number")
    )


def error_rate_by_node(lines: DataFrame) -> DataFrame:
    """Per node (``nodeN`` in the file name) and hour of event time: lines, ERROR lines and their share.

    Lines need at least three tab-separated fields and a readable time.
    """
    rows_ = parsed_levels(lines).filter(F.col("event_ts").isNotNull())
    per = rows_.groupBy(
        F.regexp_extract("file_name", r"(node[0-9]+)", 1).alias("node"),
        F.date_trunc("hour", "event_ts").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level") == "ERROR").alias("errors"))
    return per.withColumn("error_share", F.col("errors") / F.col("lines"))


# (spark, data_dir) forms

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "log_lines")


def log_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return search(_lines(spark, data_dir)).select("line_id", "line")


def log_search_rejects(spark: SparkSession, data_dir: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    return search_rejects(_lines(spark, data_dir), level).select("line_id", "line")


def log_tail_batch(spark: SparkSession, data_dir: str, keyword: str = "info") -> DataFrame:
    return tail(_lines(spark, data_dir), keyword).select("line_id", "file_name", "line")


def log_level_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_counts_per_minute(_lines(spark, data_dir))


def log_error_rate_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_by_node(_lines(spark, data_dir))


def log_error_messages_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_error_patterns(_lines(spark, data_dir))
