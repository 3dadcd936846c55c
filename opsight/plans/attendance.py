"""Badge swipes and an employee roster become daily attendance.

Raw inputs are line tables: ``roster_lines(line_no, line)``, a CSV export
with a header, and ``swipe_lines(line_id, file_path, line)``, the lines of
badge-reader files named ``yyyy/MM/gate-yyyy-MM-dd-N.csv`` after their
upload day. A swipe line is ``seq,reader_id,site,emp_id,swipe_ts,direction``.

Attendance per employee and UTC day: the time of the entry with the lowest
``seq``, of the exit with the highest ``seq`` (the reader's arrival order,
which can disagree with the clock), and the whole minutes between them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.parsing import (
    date_in_name,
    field,
    minutes_between,
    parse_once,
    split_fields,
    strict_long,
    strict_millis_ts,
)
from opsight.functions.render import format_event_time, to_delimited
from opsight.operators.aggregates import first_in_last_out
from opsight.operators.filters import drop_header, exclude_values
from opsight.operators.joins import keep_members
from opsight.session import run_dir, use_utc
from opsight.sinks.batch import write_text
from opsight.sources.batch import read_dated_files, read_lines, read_numbered_lines, read_table

# Roster values that make an employee ineligible for attendance.
EXCLUDED_DEPTS = ("Inside Sales", "Agency Staff")
EXCLUDED_UNITS = ("Fraud Analysis",)

_SKETCH_SIZE = 14  # log2 of a badge sketch's slots

ATTENDANCE_COLUMNS = ["entrydate", "empid", "indate", "outdate", "duration"]


# --------------------------------------------------------------------------- roster

def eligible_employees(
    roster_lines: DataFrame,
    excluded_depts: Sequence[str] = EXCLUDED_DEPTS,
    excluded_units: Sequence[str] = EXCLUDED_UNITS,
) -> DataFrame:
    """Distinct ``emp_id`` of roster lines that are not excluded.

    Header lines are dropped (also repeats in another case); lines with
    fewer than 11 fields or a non-integer id are dropped; a line is excluded
    when its trimmed dept (field 10) or unit (field 9) is listed. An id with
    one excluded and one allowed line stays eligible.
    """
    body = drop_header(roster_lines, "line_no", "line").select(split_fields("line").alias("_f"))
    f = F.col("_f")
    parsed = parse_once(
        body,
        [],
        [
            strict_long(field(f, 1)).alias("emp_id"),
            field(f, 9).alias("unit"),
            field(f, 10).alias("dept"),
            F.size(f).alias("_n"),
        ],
    ).filter((F.col("_n") >= 11) & F.col("emp_id").isNotNull())
    kept = exclude_values(parsed, {"dept": list(excluded_depts), "unit": list(excluded_units)})
    return kept.select("emp_id").distinct()


# --------------------------------------------------------------------------- swipes

def _swipe_fields(lines: DataFrame) -> DataFrame:
    split = lines.select("line_id", "file_path", "line", split_fields("line").alias("_f"))
    f = F.col("_f")
    return parse_once(
        split,
        ["line_id", "file_path", "line"],
        [
            F.size(f).alias("_n"),
            strict_long(field(f, 0)).alias("seq"),
            strict_long(field(f, 3)).alias("emp_id"),
            strict_millis_ts(field(f, 4)).alias("swipe_ts"),
            (F.lower(field(f, 5)) == "in").alias("is_entry"),
        ],
    )


def _reject_reason():
    return (
        F.when(F.col("_n") < 6, "fields")
        .when(F.col("seq").isNull(), "seq")
        .when(F.col("emp_id").isNull(), "emp_id")
        .when(F.col("swipe_ts").isNull(), "time")
    )


def swipe_rows(swipe_lines: DataFrame) -> DataFrame:
    """Typed swipes of every valid line, repeats kept (a narrow step, no shuffle).

    Attendance depends only on the set of swipes, so exact repeats do not
    change it; the attendance jobs use these rows and skip de-duplication.
    """
    typed = _swipe_fields(swipe_lines).filter(_reject_reason().isNull())
    return typed.select(
        "line_id",
        date_in_name("file_path").alias("file_date"),
        "seq",
        "emp_id",
        "swipe_ts",
        F.coalesce("is_entry", F.lit(False)).alias("is_entry"),
    )


def valid_swipes(swipe_lines: DataFrame) -> DataFrame:
    """Typed swipes of valid lines, identical lines counted once (lowest line_id kept).

    Columns: line_id, file_date, seq, emp_id, swipe_ts, is_entry.
    Validation is narrow; only valid lines are shuffled for the de-duplication,
    and repeats collapse in the map-side partial aggregate.
    """
    typed = _swipe_fields(swipe_lines).filter(_reject_reason().isNull())
    typed = typed.withColumn("file_date", date_in_name("file_path"))
    first = typed.groupBy("line").agg(
        F.min("line_id").alias("line_id"),
        F.min_by("file_date", "line_id").alias("file_date"),
        F.first("seq").alias("seq"),
        F.first("emp_id").alias("emp_id"),
        F.first("swipe_ts").alias("swipe_ts"),
        F.first("is_entry").alias("is_entry"),
    )
    return first.select(
        "line_id",
        "file_date",
        "seq",
        "emp_id",
        "swipe_ts",
        F.coalesce("is_entry", F.lit(False)).alias("is_entry"),
    )


def quarantined_swipes(swipe_lines: DataFrame) -> DataFrame:
    """Invalid lines with the first failed check: fields, seq, emp_id or time."""
    return (
        _swipe_fields(swipe_lines)
        .withColumn("reason", _reject_reason())
        .filter(F.col("reason").isNotNull())
        .select("line_id", "file_path", "reason")
    )


def file_quality(swipe_lines: DataFrame) -> DataFrame:
    """Per upload day (from the file name): lines, valid lines and rejects by first failed check."""
    checked = _swipe_fields(swipe_lines).select(date_in_name("file_path").alias("file_date"), _reject_reason().alias("r"))
    return checked.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("r").isNull()).alias("valid"),
        *[F.count_if(F.col("r") == reason).alias(f"bad_{reason}") for reason in ("fields", "seq", "emp_id", "time")],
    )


def swipes_missed_by_daily(swipes: DataFrame) -> DataFrame:
    """Valid swipes filed neither on their own UTC day nor the next.

    The daily job for run date D reads only files of D and D-1 and keeps
    swipes of D-1, so these swipes are never seen by any daily run.
    """
    day = F.to_date("swipe_ts")
    return swipes.filter(
        F.col("file_date").isNull() | ~((F.col("file_date") == day) | (F.col("file_date") == F.date_add(day, 1)))
    ).select("line_id", "emp_id", "swipe_ts", "file_date")


# --------------------------------------------------------------------------- attendance

def employee_days(swipes: DataFrame, eligible: DataFrame) -> DataFrame:
    """First entry, last exit and swipe counts per eligible employee and UTC day."""
    members = keep_members(swipes, eligible, "emp_id")
    days = members.withColumn("entrydate", F.to_date("swipe_ts"))
    return first_in_last_out(days, ["entrydate", "emp_id"]).withColumnRenamed("emp_id", "empid")


def complete_days(days: DataFrame) -> DataFrame:
    """Attendance rows: employee-days with both an entry and an exit."""
    return days.filter(F.col("indate").isNotNull() & F.col("outdate").isNotNull()).select(
        "entrydate",
        "empid",
        "indate",
        "outdate",
        minutes_between("indate", "outdate").alias("duration"),
    )


def incomplete_days(days: DataFrame) -> DataFrame:
    """Employee-days with swipes on one side only."""
    return days.filter(F.col("indate").isNull() | F.col("outdate").isNull()).select(
        "entrydate",
        "empid",
        (F.col("entries") > 0).alias("has_entry"),
        (F.col("exits") > 0).alias("has_exit"),
    )


def attendance(swipes: DataFrame, eligible: DataFrame) -> DataFrame:
    """Attendance rows for every eligible employee and day present in the swipes."""
    return complete_days(employee_days(swipes, eligible))


def _timely_day(swipes: DataFrame, run_dates: Sequence[dt.date]) -> DataFrame:
    # A run date sees the previous day's swipes from files of that day or the next.
    targets = [run - dt.timedelta(days=1) for run in run_dates]
    day = F.to_date("swipe_ts")
    return swipes.filter(
        day.isin(targets) & ((F.col("file_date") == day) | (F.col("file_date") == F.date_add(day, 1)))
    )


def daily_attendance(
    swipe_lines: DataFrame, roster_lines: DataFrame, run_dates: Sequence[dt.date]
) -> DataFrame:
    """Attendance of the day before each run date, from that day's and the run date's files.

    Files are told by the date in their path, whatever else they are called;
    lines of other files are dropped before they are parsed. Several run
    dates are computed in one pass.
    """
    days = {day for run in run_dates for day in (run - dt.timedelta(days=1), run)}
    cond = F.lit(False)
    for day in sorted(days):
        cond = cond | F.col("file_path").contains(f"{day:%Y-%m-%d}")
    swipes = _timely_day(swipe_rows(swipe_lines.filter(cond)), run_dates)
    return attendance(swipes, eligible_employees(roster_lines))


def daily_attendance_from_files(
    spark: SparkSession, root: str, roster_lines: DataFrame, run_date: dt.date, prefix: str = "*"
) -> DataFrame:
    """The daily job over badge-reader text files under ``root/yyyy/MM/``.

    Only the two dated file groups are listed and read; a day without files
    contributes nothing.
    """
    files = read_dated_files(spark, root, prefix, run_date)
    lines = files.select(F.monotonically_increasing_id().alias("line_id"), "file_path", F.col("value").alias("line"))
    swipes = _timely_day(swipe_rows(lines), [run_date])
    return attendance(swipes, eligible_employees(roster_lines))


def monthly_summary(att: DataFrame) -> DataFrame:
    """Days present, total and average minutes per employee and calendar month."""
    return (
        att.groupBy(F.trunc("entrydate", "month").alias("month"), "empid")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("duration").alias("total_minutes"))
        .withColumn("avg_minutes", F.col("total_minutes") / F.col("days"))
    )


def distinct_employees_per_day(swipes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct badges per UTC day (HyperLogLog++, bounded memory per day)."""
    return swipes.groupBy(F.to_date("swipe_ts").alias("swipe_date")).agg(
        F.approx_count_distinct("emp_id", rsd).cast("double").alias("employees")
    )


def duration_quantiles(att: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of minutes per month."""
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (
        att.groupBy(F.trunc("entrydate", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("month", "rows", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))
    )


def long_days(att: DataFrame, limit: float = 600) -> DataFrame:
    """Attendance rows of more than ``limit`` minutes, with the first day of their month."""
    return att.filter(F.col("duration") > limit).select(F.trunc("entrydate", "month").alias("month"), "entrydate", "empid", "duration")


def daily_badge_sketches(swipes: DataFrame) -> DataFrame:
    """One summary per UTC day of the badges seen: ``day`` and ``badges``, a HyperLogLog sketch of 16 KB at most."""
    return swipes.groupBy(F.to_date("swipe_ts").alias("day")).agg(F.hll_sketch_agg("emp_id", F.lit(_SKETCH_SIZE)).alias("badges"))


def distinct_over_ranges(sketches: DataFrame, lengths: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct badges of the ranges of so many days that end on each day of ``sketches``.

    Only the daily summaries are read. Estimates are off by less than 1 % as
    a rule, and a badge seen on several days of a range counts once.
    """
    def ends(length: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda later: F.struct(F.date_add("day", later).alias("last_day"), F.lit(length).alias("days")))

    ranges = F.flatten(F.array(*map(ends, lengths)))
    merged = sketches.select("badges", F.inline(ranges)).groupBy("last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("badges")).cast("double").alias("employees"))
    return merged.join(sketches.select(F.col("day").alias("last_day")), "last_day", "left_semi")


def absences(swipes: DataFrame, eligible: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Unbroken runs of working days (Monday to Friday) from ``start`` to ``end`` on which an eligible employee has no swipe.

    Columns: ``empid``, ``first_day``, ``last_day`` and ``days``. Working
    days are numbered; an absence is a gap between the numbers of two days
    with swipes, or before the first or after the last.
    """
    working = [day for day in date_range(start, end) if day.weekday() < 5]
    calendar = F.array(*[F.lit(day) for day in working]).cast("array<date>")
    number = F.array_position(calendar, F.to_date("swipe_ts"))
    present = swipes.select("emp_id", number.alias("number")).filter("number > 0").groupBy("emp_id").agg(F.collect_set("number").alias("seen"))  # at most the working days
    edges = [F.array(F.lit(n).cast("long")) for n in (0, len(working) + 1)]
    seen = F.concat(edges[0], F.array_sort(F.coalesce("seen", F.array().cast("array<bigint>"))), edges[1])
    gaps = F.zip_with(F.slice(seen, 1, F.size(seen) - 1), F.slice(seen, 2, F.size(seen) - 1), lambda a, b: F.struct((a + 1).cast("int").alias("first"), (b - 1).cast("int").alias("last")))
    found = eligible.join(present, "emp_id", "left").select(F.col("emp_id").alias("empid"), F.inline(gaps)).filter("first <= last")
    return found.select("empid", F.get(calendar, F.col("first") - 1).alias("first_day"), F.get(calendar, F.col("last") - 1).alias("last_day"), (F.col("last") - F.col("first") + 1).cast("long").alias("days"))


def attendance_record(separator: str = ",") -> Column:
    """An attendance row as text: times to the millisecond, minutes with one decimal place."""
    times = [format_event_time(c) for c in ("indate", "outdate")]
    return to_delimited(["entrydate", "empid", *times, F.format_string("%.1f", "duration")], separator)


# --------------------------------------------------------------------------- table sinks

def write_attendance(att: DataFrame, path: str, replace_days: bool = False, days: Sequence[dt.date] = ()) -> None:
    """Write attendance rows to a parquet table partitioned by day.

    By default rows are appended. With ``replace_days`` only the day
    partitions present in ``att`` are replaced (dynamic partition
    overwrite), so rerunning a day never duplicates its rows and leaves
    every other day untouched. ``days`` names the days that ``att`` covers:
    those without rows are emptied too.
    """
    if replace_days and days:
        att = att.persist()
    # Rebalancing by day lets adaptive execution merge small days into one
    # file and split a very busy day over several writers.
    writer = att.select(*ATTENDANCE_COLUMNS).hint("rebalance", "entrydate").write.partitionBy("entrydate")
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)
    if replace_days and days:
        for day in _days_without_rows(att, days):
            att.select(*ATTENDANCE_COLUMNS).drop("entrydate").filter("false").write.mode("overwrite").parquet(f"{path}/entrydate={day}")
        att.unpersist()


def _days_without_rows(att: DataFrame, days: Sequence[dt.date]) -> list[dt.date]:
    found = {r["entrydate"] for r in att.filter(F.col("entrydate").isin(list(days))).select("entrydate").distinct().collect()}  # at most ``days``
    return sorted(set(days) - found)


def run_daily_from_files(
    spark: SparkSession, swipe_root: str, roster_path: str, run_date: dt.date, table: str, rerun: bool = False,
    prefix: str = "*",
) -> None:
    """The daily job over files: swipes under ``swipe_root/yyyy/MM/``, the roster CSV, a catalog table."""
    use_utc(spark)
    roster_lines = read_numbered_lines(spark, roster_path)
    att = daily_attendance_from_files(spark, swipe_root, roster_lines, run_date, prefix)
    write_attendance_table(spark, att, table, replace_days=rerun, days=[run_date - dt.timedelta(days=1)])


def write_attendance_table(
    spark: SparkSession, att: DataFrame, table: str, replace_days: bool = False, days: Sequence[dt.date] = ()
) -> None:
    """Write attendance rows to a catalog table partitioned by day.

    The table is created on first use with the day as its last column, as
    ``INSERT INTO`` matches columns by position. Later writes append, or with
    ``replace_days`` overwrite only the days present in ``att`` and empty
    those of ``days`` that have no rows in it.
    """
    ordered = att.select("empid", "indate", "outdate", "duration", "entrydate")
    if not spark.catalog.tableExists(table):
        ordered.write.format("parquet").partitionBy("entrydate").saveAsTable(table)
        return
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=replace_days)
        for day in _days_without_rows(att, days) if replace_days and days else ():
            none = ordered.drop("entrydate").filter("false")
            spark.sql(f"INSERT OVERWRITE {table} PARTITION (entrydate = DATE'{day}') SELECT * FROM {{none}}", none=none)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_attendance(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ATTENDANCE_COLUMNS)


def run_daily(
    spark: SparkSession,
    swipe_lines: DataFrame,
    roster_lines: DataFrame,
    run_dates: Sequence[dt.date],
    table: str,
    rerun: bool = False,
) -> None:
    """Compute the daily attendance for the run dates and store it in ``table``.

    A first run appends; a rerun replaces exactly its own days.
    """
    use_utc(spark)
    days = [run - dt.timedelta(days=1) for run in run_dates]
    write_attendance(daily_attendance(swipe_lines, roster_lines, run_dates), table, replace_days=rerun, days=days)


def run_ingest(swipe_lines: DataFrame, typed_table: str, quarantine_table: str) -> None:
    """Write valid swipes to a typed table and invalid lines, with their reason, to a quarantine table."""
    valid_swipes(swipe_lines).write.mode("errorifexists").parquet(typed_table)
    quarantined_swipes(swipe_lines).write.mode("errorifexists").parquet(quarantine_table)


def run_backfill(spark: SparkSession, swipe_lines: DataFrame, roster_lines: DataFrame, table: str) -> None:
    """Append attendance for every eligible employee and day to the day-partitioned table."""
    use_utc(spark)
    write_attendance(attendance(swipe_rows(swipe_lines), eligible_employees(roster_lines)), table)


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


# --------------------------------------------------------------------------- (spark, data_dir) forms

def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_table(spark, data_dir, "swipe_lines"), read_table(spark, data_dir, "roster_lines")


def roster_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_employees(read_table(spark, data_dir, "roster_lines"))


def swipe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed swipes, after writing the typed and quarantine tables of one ingest run."""
    use_utc(spark)
    lines = read_table(spark, data_dir, "swipe_lines")
    base = run_dir(spark, "swipe_ingest")
    run_ingest(lines, f"{base}/swipes", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/swipes")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return valid_swipes(read_table(spark, data_dir, "swipe_lines"))


def swipe_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_swipes(read_table(spark, data_dir, "swipe_lines"))


def _backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    swipes, roster = _inputs(spark, data_dir)
    return attendance(swipe_rows(swipes), eligible_employees(roster))


def attendance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attendance table after appending every employee-day of all swipe files."""
    swipes, roster = _inputs(spark, data_dir)
    table = f"{run_dir(spark, 'attendance_backfill')}/attendance"
    run_backfill(spark, swipes, roster, table)
    return read_attendance(spark, table)


def attendance_daily(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """The attendance table after one daily run for ``run_date``."""
    swipes, roster = _inputs(spark, data_dir)
    table = f"{run_dir(spark, 'attendance_daily')}/attendance"
    run_daily(spark, swipes, roster, [run_date], table)
    return read_attendance(spark, table)


def attendance_incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    swipes, roster = _inputs(spark, data_dir)
    return incomplete_days(employee_days(swipe_rows(swipes), eligible_employees(roster)))


def attendance_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_summary(_backfill(spark, data_dir))


def attendance_distinct_employees_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated lines do not change a distinct count, so they need not be found first.
    return distinct_employees_per_day(swipe_rows(_inputs(spark, data_dir)[0]))


def attendance_distinct_employees_range(spark: SparkSession, data_dir: str, lengths: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct badges over ranges of days, from stored daily summaries."""
    path = f"{run_dir(spark, 'badge_sketches')}/days"
    daily_badge_sketches(swipe_rows(_inputs(spark, data_dir)[0])).write.parquet(path)
    return distinct_over_ranges(spark.read.parquet(path), lengths)


def attendance_long_days(spark: SparkSession, data_dir: str, limit: float = 600) -> DataFrame:
    """Employee-days with more than ``limit`` minutes between first entry and last exit."""
    return long_days(_backfill(spark, data_dir), limit)


def attendance_absences(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 3, 1), end: dt.date = dt.date(2024, 4, 30)
) -> DataFrame:
    """Absences of all eligible employees."""
    swipes, roster = _inputs(spark, data_dir)
    return absences(swipe_rows(swipes), eligible_employees(roster), start, end)


def attendance_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all attendance as text files and list the records with their day and employee, as read back."""
    path = f"{run_dir(spark, 'attendance_export')}/records"
    write_text(_backfill(spark, data_dir), path, attendance_record())
    fields = split_fields("value")
    return read_lines(spark, path).select(field(fields, 0).cast("date").alias("entrydate"), field(fields, 1).cast("long").alias("empid"), F.col("value").alias("record"))


def attendance_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles(_backfill(spark, data_dir))


def daily_gaps(swipe_lines: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Employee-days where the daily job's row differs from the backfill's.

    The daily job for a day sees only swipes filed that day or the next, so
    late uploads can remove a day, or change its entry, exit or minutes.
    Both sides are computed in one pass each and compared with a full outer
    join on (entrydate, empid); rows present and equal on both sides drop out.
    """
    rows_ = swipe_rows(swipe_lines)
    eligible = eligible_employees(roster_lines)
    full = attendance(rows_, eligible)
    day = F.to_date("swipe_ts")
    timely = rows_.filter((F.col("file_date") == day) | (F.col("file_date") == F.date_add(day, 1)))
    daily = attendance(timely, eligible)
    b = full.select("entrydate", "empid", F.col("indate").alias("b_in"), F.col("outdate").alias("b_out"), F.col("duration").alias("backfill_duration"))
    d = daily.select("entrydate", "empid", F.col("indate").alias("d_in"), F.col("outdate").alias("d_out"), F.col("duration").alias("daily_duration"))
    both = b.join(d, ["entrydate", "empid"], "full_outer")
    same = F.coalesce((F.col("b_in") == F.col("d_in")) & (F.col("b_out") == F.col("d_out")), F.lit(False))
    return both.filter(~same).select("entrydate", "empid", "backfill_duration", "daily_duration")


def attendance_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    swipes, roster = _inputs(spark, data_dir)
    return daily_gaps(swipes, roster)


def swipe_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_quality(read_table(spark, data_dir, "swipe_lines"))


def swipes_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    return swipes_missed_by_daily(_valid(spark, data_dir))


def attendance_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attendance table after daily runs for 2024-03-02..2024-05-01 and reruns for 2024-03-10..2024-03-20.

    The first pass appends every day; the reruns replace exactly their own
    day partitions, so the table ends with one row per employee and day.
    """
    swipes, roster = _inputs(spark, data_dir)
    table = f"{run_dir(spark, 'attendance')}/attendance"
    run_daily(spark, swipes, roster, date_range(dt.date(2024, 3, 2), dt.date(2024, 5, 1)), table)
    run_daily(spark, swipes, roster, date_range(dt.date(2024, 3, 10), dt.date(2024, 3, 20)), table, rerun=True)
    return read_attendance(spark, table)
