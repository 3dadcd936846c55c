"""Forecasting a flight's arrival delay at take-off.

What a flight gains or loses on its way is learned from earlier flights: a
linear part for what is known about the flight itself, then a correction for
its carrier, its origin and its destination. Corrections shrink towards
nothing for names with few flights, so names never seen before need no care.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.parsing import field, parse_once, strict_long
from opsight.plans.connections import line_date
from opsight.plans.flights import kept_lines
from opsight.session import run_dir
from opsight.sources.batch import read_table

FIRST_DAY = dt.date(2024, 4, 1)
# Known at take-off, by 0-based field: nothing about the flight's later course is read.
NUMBERS = {"dep_delay": 15, "taxi_out": 20, "scheduled_minutes": 12, "distance": 18, "scheduled_departure": 5}
NAMES = {"carrier": 8, "origin": 16, "dest": 17}
_SHRINK = 50  # flights that count as much as the assumption that a name makes no difference
_EDGE = 0.01  # share of values at either end that are taken for the nearest usual value


def flights_at_take_off(lines: DataFrame) -> DataFrame:
    """Flights with a valid date and departure delay: what is known at take-off and, for learning, ``arr_delay``."""
    f = F.col("_f")
    parsed = parse_once(
        kept_lines(lines),
        ["line_no"],
        [
            line_date(f).alias("day"), strict_long(field(f, 14)).alias("arr_delay"),
            *[strict_long(field(f, pos)).cast("double").alias(name) for name, pos in NUMBERS.items()],
            *[F.coalesce(field(f, pos), F.lit("")).alias(name) for name, pos in NAMES.items()],
        ],
    )
    return parsed.dropna(subset=["day", "dep_delay"])


@dataclass
class DelayModel:
    """What ``learn`` found; ``effects`` has a row for each name (``kind``, ``name``, ``effect``)."""

    limits: dict[str, tuple[float, float, float]]
    weights: dict[str, float]
    constant: float
    effects: DataFrame | None

    def _usual(self, name: str) -> Column:
        low, middle, high = self.limits[name]
        return F.least(F.greatest(F.coalesce(name, F.lit(middle)), F.lit(low)), F.lit(high))

    def _linear(self) -> Column:
        return reduce(lambda total, name: total + self.weights[name] * self._usual(name), self.weights, F.lit(self.constant))

    def forecast(self, flights: DataFrame) -> DataFrame:
        """``flights`` with ``forecast``, the expected arrival delay in minutes; never null."""
        gain = self._linear()
        columns = flights.columns
        if self.effects is not None:
            for kind in NAMES:
                own = self.effects.filter(F.col("kind") == kind).select(F.col("name").alias(kind), F.col("effect").alias(f"_{kind}"))
                flights = flights.join(own, kind, "left")
                gain = gain + F.coalesce(f"_{kind}", F.lit(0.0))
        return flights.select(*columns, (F.col("dep_delay") + gain).alias("forecast"))


def learn(flights: DataFrame, folder: str) -> DelayModel:
    """Fit a ``DelayModel`` on ``flights`` that have arrived. Without any, the departure delay is the forecast.

    Three passes: usual ranges of all values, sums for the linear part (one
    small matrix whatever the number of flights), and means of what is left
    by carrier, origin and destination. The constant makes as many forecasts
    too high as too low, which keeps the mean absolute error small.
    """
    gained = flights.filter("arr_delay is not null").withColumn("gain", F.col("arr_delay") - F.col("dep_delay"))
    names = ["gain", *NUMBERS]
    found = gained.agg(*[F.percentile_approx(n, [_EDGE, 0.5, 1 - _EDGE]).alias(n) for n in names]).first()
    if found["gain"] is None:
        return DelayModel({}, {}, 0.0, None)
    model = DelayModel({n: tuple(found[n] or (0.0, 0.0, 0.0)) for n in names}, {}, 0.0, None)
    rows = gained.select(*NAMES, *[model._usual(n).alias(n) for n in names])
    fit = LinearRegression(featuresCol="features", labelCol="gain", solver="normal", regParam=1e-3).fit(VectorAssembler(inputCols=list(NUMBERS), outputCol="features").transform(rows))
    model.weights, model.constant = dict(zip(NUMBERS, map(float, fit.coefficients))), float(fit.intercept)
    left = rows.withColumn("left", F.col("gain") - model._linear())
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in NAMES])
    effects = left.select("left", F.inline(kinds)).groupBy("kind", "name").agg((F.sum("left") / (F.count("left") + _SHRINK)).alias("effect"))
    effects.write.parquet(f"{folder}/effects")
    model.effects = flights.sparkSession.read.parquet(f"{folder}/effects")
    error = model.forecast(gained).agg(F.percentile_approx(F.col("arr_delay") - F.col("forecast"), 0.5)).first()[0]
    model.constant += error
    return model


def flight_arrival_forecast(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Forecasts for all flights from ``first_day`` on, learned from those before."""
    folder = run_dir(spark, "flight_arrival_forecast")
    flights_at_take_off(read_table(spark, data_dir, "flight_lines")).write.parquet(f"{folder}/flights")
    flights = spark.read.parquet(f"{folder}/flights")
    model = learn(flights.filter(F.col("day") < F.lit(first_day)), folder)
    return model.forecast(flights.filter(F.col("day") >= F.lit(first_day))).select("line_no", "forecast")
