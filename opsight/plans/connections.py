"""Flight connections that timetables offer and that delays break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.parsing import field, parse_once, strict_long
from opsight.plans.flights import kept_lines
from opsight.sources.batch import read_table

SHORTEST_MINUTES, LONGEST_MINUTES = 30, 180
_DAY = 1440


def line_date(fields: Column) -> Column:
    """The date in the first three fields of a flight line, null if there is no such day."""
    year, month, day = (strict_long(field(fields, pos)).cast("string") for pos in range(3))
    return F.try_to_date(F.concat(year, F.lit("-"), month, F.lit("-"), day), "y-M-d")


def _minute_of_day(clock: Column) -> Column:
    """Minutes since midnight of an ``hhmm`` number up to 2400, else null."""
    return F.when(clock.between(0, 2400) & (clock % 100 < 60), F.floor(clock / 100) * 60 + clock % 100)


def timetable(lines: DataFrame) -> DataFrame:
    """Scheduled departure and arrival of every flight, in minutes since 1970, with both delays (null if not an integer).

    An arrival at an earlier time of day than the departure is on the next
    day. Lines without a valid date or valid scheduled times are left out.
    """
    f = F.col("_f")
    parsed = parse_once(
        kept_lines(lines),
        [],
        [
            field(f, 16).alias("origin"), field(f, 17).alias("dest"),
            F.datediff(line_date(f), F.lit("1970-01-01").cast("date")).cast("long").alias("_day"),
            _minute_of_day(strict_long(field(f, 5))).alias("_out"), _minute_of_day(strict_long(field(f, 7))).alias("_in"),
            strict_long(field(f, 14)).alias("arr_delay"), strict_long(field(f, 15)).alias("dep_delay"),
        ],
    ).dropna(subset=["_day", "_out", "_in"])
    departs = F.col("_day") * _DAY + F.col("_out")
    arrives = F.col("_day") * _DAY + F.col("_in") + F.when(F.col("_in") < F.col("_out"), _DAY).otherwise(0)
    return parsed.select("origin", "dest", departs.alias("departs"), arrives.alias("arrives"), "arr_delay", "dep_delay")


def missed_connections(flights: DataFrame, shortest: int = SHORTEST_MINUTES, longest: int = LONGEST_MINUTES) -> DataFrame:
    """Per airport: scheduled connections and how many of them are missed.

    Two flights connect if the second leaves ``shortest`` to ``longest``
    minutes after the first arrives. The connection is missed if a delay is
    unknown or leaves less than ``shortest`` minutes between the two.

    Flights of equal time and delay are counted first. Then arrivals meet
    departures by airport and stretch of time, so even the busiest airport
    is spread over many tasks, and only flights close in time are compared.
    """
    width = longest - shortest + 1
    came = flights.groupBy(F.col("dest").alias("airport"), "arrives", F.col("arr_delay").alias("late_in")).agg(F.count(F.lit(1)).alias("came"))
    left = flights.groupBy(F.col("origin").alias("airport"), "departs", F.col("dep_delay").alias("late_out")).agg(F.count(F.lit(1)).alias("left"))
    stretch = lambda minute: F.floor(minute / width)
    came = came.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(F.col("arrives") + shortest), stretch(F.col("arrives") + longest)))))
    left = left.withColumn("stretch", stretch(F.col("departs")))
    wait = F.col("departs") - F.col("arrives")
    pairs = came.join(left, ["airport", "stretch"]).filter(wait.between(shortest, longest))
    exact = [F.col(c).cast("decimal(20,0)") for c in ("late_out", "late_in")]  # odd delays must not overflow
    kept = F.coalesce(wait + exact[0] - exact[1] >= shortest, F.lit(False))
    number = F.col("came") * F.col("left")
    totals = pairs.groupBy("airport").agg(F.sum(number).alias("connections"), F.sum(F.when(kept, 0).otherwise(number)).alias("missed"))
    return totals.withColumn("missed_share", F.col("missed") / F.col("connections"))


def flight_missed_connections(
    spark: SparkSession, data_dir: str, shortest: int = SHORTEST_MINUTES, longest: int = LONGEST_MINUTES
) -> DataFrame:
    """Scheduled and missed connections of every airport."""
    return missed_connections(timetable(read_table(spark, data_dir, "flight_lines")), shortest, longest)
