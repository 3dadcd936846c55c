"""Time really spent on site: stays, work shifts and how many people are inside.

A *stay* runs from an entry to the same badge's very next swipe, if that is
an exit soon enough. Swipes follow each other in the order in which the
readers numbered them (``seq``). Midnight does not matter, so night work
counts in full, and breaks outside are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.operators.joins import keep_members
from opsight.operators.ordered import LARGE_KEY, cut_large_keys, with_last_known, with_neighbour
from opsight.plans.attendance import eligible_employees, valid_swipes
from opsight.session import run_dir, use_utc
from opsight.sinks.batch import store
from opsight.sources.batch import read_table

LONGEST_STAY_HOURS = 16
SHIFT_GAP_HOURS = 6
_HOUR = 3_600_000  # milliseconds
_ORDER = ["seq", "swipe_ts", "line_id"]


def stays(swipes: DataFrame, folder: str, longest_hours: float = LONGEST_STAY_HOURS, large_key: int = LARGE_KEY) -> DataFrame:
    """Stays of every badge, stored below ``folder``.

    ``swipes`` are those of ``valid_swipes``. Both a stay without length and
    one of exactly ``longest_hours`` count. Columns: ``emp_id``, the entry's
    ``line_id``, ``seq`` and time (``swipe_ts``), ``left_at``, and the
    ``part`` of a badge with very many swipes.
    """
    stored = store(swipes.select("emp_id", "seq", "swipe_ts", "line_id", "is_entry"), f"{folder}/swipes")
    paired = with_neighbour(cut_large_keys(stored, "emp_id", "seq", large_key), "emp_id", _ORDER, F.struct("is_entry", "swipe_ts"), "next", 1)
    length = F.unix_millis("next.swipe_ts") - F.unix_millis("swipe_ts")
    kept = paired.filter(F.col("is_entry") & ~F.col("next.is_entry") & length.between(0, int(longest_hours * _HOUR)))
    return store(kept.select("emp_id", *_ORDER, F.col("next.swipe_ts").alias("left_at"), "part", "cut"), f"{folder}/stays")


def shifts(found: DataFrame, gap_hours: float = SHIFT_GAP_HOURS) -> DataFrame:
    """Group ``stays`` into shifts: a stay that starts more than ``gap_hours`` after the end of the one before opens a new one.

    One row per shift: ``line_id`` of its first entry, ``empid``,
    ``started_at``, ``ended_at`` (when the last stay ends), ``stays`` and
    ``minutes`` inside, rounded down once for the whole shift.
    """
    after = with_neighbour(found, "emp_id", _ORDER, F.struct("left_at"), "before", -1)
    gap = F.unix_millis("swipe_ts") - F.unix_millis("before.left_at")
    opens = F.when(F.col("before").isNull() | (gap > int(gap_hours * _HOUR)), F.struct("line_id", "swipe_ts"))
    grouped = with_last_known(after, "emp_id", _ORDER, opens, "shift")
    inside = F.sum(F.unix_millis("left_at") - F.unix_millis("swipe_ts"))
    return (
        grouped.groupBy("emp_id", "shift")
        .agg(F.max_by("left_at", F.struct(*_ORDER)).alias("ended_at"), F.count(F.lit(1)).alias("stays"), F.floor(inside / 60_000).cast("bigint").alias("minutes"))
        .select("shift.line_id", F.col("emp_id").alias("empid"), F.col("shift.swipe_ts").alias("started_at"), "ended_at", "stays", "minutes")
    )


def peak_per_hour(found: DataFrame) -> DataFrame:
    """The largest number of ``stays`` open at one moment of each clock hour (UTC) in which any is open.

    A stay is open from its entry until just before its exit. Entries and
    exits are first summed by moment, so an hour has at most as many rows as
    milliseconds. Running totals stay within their hour, and the number of
    people inside is carried from hour to hour in a table with one row an hour.
    """
    open_for = found.filter(F.col("left_at") > F.col("swipe_ts"))
    moves = open_for.select(F.inline(F.array(F.struct(F.col("swipe_ts").alias("at"), F.lit(1).alias("change")), F.struct(F.col("left_at").alias("at"), F.lit(-1).alias("change")))))
    moments = moves.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.date_trunc("hour", "at"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = moments.withColumn("inside", running).groupBy("hour").agg(F.sum("change").alias("change"), F.max("inside").alias("top"), F.min("at").alias("first"))
    by_hour = Window.orderBy("hour")  # one row an hour
    carried = hours.select(
        "hour", "top", "first",
        F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("change").over(by_hour).alias("after"),
        F.lead("hour").over(by_hour).alias("next"),
    )
    # Those inside at the full hour count, unless the first change comes at that very moment.
    at_start = F.when(F.col("first") > F.col("hour"), F.col("before")).otherwise(0)
    own = F.struct("hour", F.greatest(F.col("before") + F.col("top"), at_start).alias("peak"))
    quiet = F.when(
        (F.col("after") > 0) & (F.col("next") > F.col("hour") + F.expr("INTERVAL 1 HOUR")),
        F.transform(F.sequence(F.col("hour") + F.expr("INTERVAL 1 HOUR"), F.col("next") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")), lambda h: F.struct(h.alias("hour"), F.col("after").alias("peak"))),
    ).otherwise(F.array().cast("array<struct<hour: timestamp, peak: bigint>>"))
    return carried.select(F.inline(F.concat(F.array(own), quiet))).filter("peak > 0")


# (spark, data_dir) forms


def attendance_shifts(
    spark: SparkSession, data_dir: str, longest_hours: float = LONGEST_STAY_HOURS, gap_hours: float = SHIFT_GAP_HOURS
) -> DataFrame:
    """Work shifts of all eligible employees."""
    use_utc(spark)
    swipes = keep_members(valid_swipes(read_table(spark, data_dir, "swipe_lines")), eligible_employees(read_table(spark, data_dir, "roster_lines")), "emp_id")
    return shifts(stays(swipes, run_dir(spark, "attendance_shifts"), longest_hours), gap_hours)


def onsite_headcount_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most people on site at one moment of each hour, visitors and unlisted badges included."""
    use_utc(spark)
    return peak_per_hour(stays(valid_swipes(read_table(spark, data_dir, "swipe_lines")), run_dir(spark, "onsite_headcount")))
