"""Looking at neighbouring rows of a key, also when one key holds a large share of all rows.

A plain window sends all rows of a key to one task. Here the rows of very
frequent keys are first cut into parts that follow each other; windows work
on one part at a time, and what lies beyond a part's edge comes from a small
table with one row a part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGE_KEY = 1_000_000  # rows of a key that one task sorts at most, about
_PARTS = 64


def cut_large_keys(df: DataFrame, key: str, order: str, most: int = LARGE_KEY) -> DataFrame:
    """``df`` with ``part`` and ``cut``: the rows of a ``key`` with more than ``most`` rows are dealt over parts of ascending ``order``.

    Rows of equal ``order`` share a part. ``cut`` is true for the rows of
    such keys. There are at most ``count / most`` of these, so the list of
    their limits is small. ``df`` is read three times; store it first if it
    is expensive to compute.
    """
    large = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > most).select(key)
    shares = [i / _PARTS for i in range(1, _PARTS)]
    limits = df.join(F.broadcast(large), key, "left_semi").groupBy(key).agg(F.percentile_approx(order, shares, 10 * _PARTS).alias("_limits"))
    part = F.when(F.col("_limits").isNull(), 0).otherwise(F.size(F.filter("_limits", lambda limit: limit < F.col(order))))
    joined = df.join(F.broadcast(limits), key, "left")
    return joined.select(*df.columns, part.alias("part"), F.col("_limits").isNotNull().alias("cut"))


def with_neighbour(df: DataFrame, key: str, order: Sequence[str], value: Column, name: str, step: int) -> DataFrame:
    """``df`` with ``value`` of the next row (``step`` 1) or the row before (-1) of the same key as ``name``, null where there is none.

    ``value`` must not be null (take a struct); ``df`` comes from ``cut_large_keys``.
    """
    pick, edge = (F.lead, F.min_by) if step > 0 else (F.lag, F.max_by)
    inside = df.withColumn(name, pick(value).over(Window.partitionBy(key, "part").orderBy(*order)))
    edges = df.filter("cut").groupBy(key, "part").agg(edge(value, F.struct(*order)).alias("_edge"))
    beyond = edges.select(key, "part", pick("_edge").over(Window.partitionBy(key).orderBy("part")).alias("_beyond"))
    return inside.join(F.broadcast(beyond), [key, "part"], "left").select(*df.columns, F.coalesce(name, "_beyond").alias(name))


def with_last_known(df: DataFrame, key: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``df`` with the last ``value`` that is not null among a key's rows up to and with each row, as ``name``."""
    up_to = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = df.withColumn(name, F.last(value, ignorenulls=True).over(up_to))
    ends = df.filter("cut").withColumn("_value", value).groupBy(key, "part").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_end"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "part", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    return inside.join(F.broadcast(carried), [key, "part"], "left").select(*df.columns, F.coalesce(name, "_carried").alias(name))
