"""On-time flight records: cleaning and delay totals.

Raw input: ``flight_lines(line_no, file_name, line)``, 29 comma-separated
fields per line, one header per file (some in lower case), ``NA`` for
missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.parsing import field, parse_once, split_fields, strict_long
from opsight.operators.filters import drop_header, drop_missing_key
from opsight.operators.topk import top_k
from opsight.session import run_dir
from opsight.sinks.batch import store
from opsight.sources.batch import read_table

# Delay measures and their 0-based field positions.
MEASURES = [
    ("arr_delay", 14), ("dep_delay", 15), ("carrier_delay", 24), ("weather_delay", 25),
    ("nas_delay", 26), ("security_delay", 27), ("late_aircraft_delay", 28),
]
MEASURE_NAMES = [m for m, _ in MEASURES]


def kept_lines(lines: DataFrame) -> DataFrame:
    """Flight lines split into fields (``_f``), without headers, short lines and lines without a flight number."""
    body = drop_header(lines, "line_no", "line")
    return (
        parse_once(body, ["line_no"], [split_fields("line").alias("_f")])
        .filter(F.size("_f") >= 29)
        .withColumn("flight_num", field(F.col("_f"), 9))
        .transform(lambda d: drop_missing_key(d, "flight_num", "NA"))
    )


def clean_records(lines: DataFrame) -> DataFrame:
    """Keyed records with seven delay measures; a non-integer measure counts as 0.

    Header lines (any case) and keys equal to NA (any case) are dropped.
    Text fields are never altered, so an airport code containing NA stays.
    """
    kept = kept_lines(lines)
    f = F.col("_f")
    return kept.select(
        "line_no",
        "flight_num",
        field(f, 16).alias("origin"),
        field(f, 17).alias("dest"),
        *[F.coalesce(strict_long(field(f, pos)), F.lit(0).cast("bigint")).alias(name) for name, pos in MEASURES],
    )


def delay_totals(records: DataFrame) -> DataFrame:
    """Per flight number: the seven sums and one route (origin and dest of one record).

    Records are first summed per flight and route with a map-side partial
    aggregate, so a flight number holding a large share of all rows costs
    one row per task in the shuffle. The route reported is the flight's
    most frequent one (ties to the larger origin, dest), chosen from that
    small per-route result.
    """
    per_route = records.groupBy("flight_num", "origin", "dest").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(m).alias(m) for m in MEASURE_NAMES]
    )
    per_flight = per_route.groupBy("flight_num").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURE_NAMES],
        F.max(F.struct("_n", "origin", "dest")).alias("_route"),
    )
    return per_flight.select("flight_num", *MEASURE_NAMES, "_route.origin", "_route.dest")


def key_count(records: DataFrame) -> DataFrame:
    """Exact number of distinct flight numbers."""
    return records.agg(F.count_distinct("flight_num").alias("keys"))


def key_count_approx(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct flight numbers (HyperLogLog++)."""
    return records.agg(F.approx_count_distinct("flight_num", rsd).cast("double").alias("keys"))


def first_rows(totals: DataFrame, n: int = 10) -> DataFrame:
    """Ten rows of the totals, the lowest flight numbers so the pick is repeatable."""
    return totals.orderBy("flight_num").limit(n)


def route_totals(lines: DataFrame) -> DataFrame:
    """Flights, cancellations and arrival delay sum and mean per origin and destination."""
    kept = kept_lines(lines)
    f = F.col("_f")
    arr = strict_long(field(f, 14))
    return (
        kept.select(
            field(f, 16).alias("origin"),
            field(f, 17).alias("dest"),
            (field(f, 21) == "1").alias("_cancelled"),
            arr.alias("_arr"),
        )
        .groupBy("origin", "dest")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if("_cancelled").alias("cancelled"),
            F.coalesce(F.sum("_arr"), F.lit(0)).cast("bigint").alias("arr_delay_sum"),
            F.avg("_arr").alias("arr_delay_avg"),
        )
    )


def top_delayed(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k flight numbers with the largest arrival delay total, ties by flight number."""
    best = top_k(totals.select("flight_num", "arr_delay"), [F.desc("arr_delay"), F.asc("flight_num")], k)
    return best.select("rank", "flight_num", "arr_delay")


def arrival_delay_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of ArrDelay per origin."""
    kept = kept_lines(lines)
    f = F.col("_f")
    q = F.percentile_approx("_arr", [0.5, 0.95], accuracy)
    return (
        kept.select(field(f, 16).alias("origin"), strict_long(field(f, 14)).alias("_arr"))
        .filter(F.col("_arr").isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("origin", "n", F.get("_q", 0).cast("double").alias("p50"), F.get("_q", 1).cast("double").alias("p95"))
    )


# Delay cause columns and their 0-based field positions, in report order.
CAUSES = [("carrier", 24), ("weather", 25), ("nas", 26), ("security", 27), ("late_aircraft", 28)]


def carrier_delay_causes(lines: DataFrame) -> DataFrame:
    """Per carrier: flights, delayed flights (ArrDelay of 15 or more) and delay minutes by cause.

    Cause values that are not integers count as 0. ``top_cause`` names the
    cause with the most minutes (ties to the earlier cause in report
    order), null when a carrier has no cause minutes.
    """
    kept = kept_lines(lines)
    f = F.col("_f")
    arr = strict_long(field(f, 14))
    minutes = [
        F.coalesce(strict_long(field(f, pos)), F.lit(0).cast("bigint")).alias(f"{name}_minutes") for name, pos in CAUSES
    ]
    per = kept.select(field(f, 8).alias("carrier"), (F.coalesce(arr, F.lit(0)) >= 15).alias("_late"), *minutes)
    sums = per.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if("_late").alias("delayed"),
        *[F.sum(f"{name}_minutes").cast("bigint").alias(f"{name}_minutes") for name, _ in CAUSES],
    )
    best = F.lit(None).cast("string")
    best_val = F.lit(0).cast("bigint")
    for name, _ in CAUSES:
        c = F.col(f"{name}_minutes")
        best = F.when(c > best_val, F.lit(name)).otherwise(best)
        best_val = F.greatest(best_val, c)
    return sums.withColumn("top_cause", best)


def run_delay_totals(records: DataFrame, show=print) -> DataFrame:
    """Report the distinct key count and ten rows of the totals; return the totals.

    The totals have one row per key. They are stored once, and the key
    count, the ten rows and the returned frame are read from there.
    """
    totals = store(delay_totals(records), f"{run_dir(records.sparkSession, 'flight_delay_totals')}/totals")
    show(f"distinct flight numbers: {totals.count()}")
    for row in first_rows(totals).collect():  # ten rows
        show(row)
    return totals


# (spark, data_dir) forms

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(_lines(spark, data_dir))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_totals(flight_records(spark, data_dir))


def flight_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per flight number, after reporting the key count and ten rows."""
    return run_delay_totals(flight_records(spark, data_dir))


def flight_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_count(flight_records(spark, data_dir))


def flight_totals_first_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_rows(_totals(spark, data_dir))


def flight_route_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_totals(_lines(spark, data_dir))


def flight_top_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_delayed(_totals(spark, data_dir))


def flight_key_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_count_approx(flight_records(spark, data_dir))


def flight_carrier_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_delay_causes(_lines(spark, data_dir))


def flight_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delay_quantiles(_lines(spark, data_dir))
