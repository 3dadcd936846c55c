"""Sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.session import run_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows in ``order``, numbered 1..k.

    The limit is applied first, so Spark plans a bounded top-k per task
    (TakeOrderedAndProject) instead of a global sort; the numbering then
    runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The k first rows of each group, numbered 1..k within the group.

    Spark pushes the rank limit below the shuffle (a per-task group limit)
    so at most k rows per group and task cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "position") -> DataFrame:
    """Number every row 1..n in one global order without a single-task window.

    The rows are range-partitioned, sorted by the order and stored once in
    the shared folder, so that counts and rows are of the same sort. Each partition
    counts its rows, a running total over those counts (one row per
    partition) gives its offset, and each row adds its place within the
    partition. Work stays spread over all tasks whatever the size.
    """
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    stored = run_dir(df.sparkSession, "global_positions")
    sorted_df.withColumn("_in_part", F.monotonically_increasing_id()).write.parquet(stored)
    sorted_df = df.sparkSession.read.parquet(stored)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_in_part").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"), "_first")
    joined = sorted_df.join(F.broadcast(offsets), "_part")
    return joined.withColumn(
        pos_col, (F.col("_offset") + F.col("_in_part") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_in_part", "_offset", "_first")
