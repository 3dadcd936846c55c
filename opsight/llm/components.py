"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``; bigint) that is not the smallest of its component: ``node`` and ``root``.

    Links are turned towards smallest neighbours, first from each node's
    larger neighbours and then from its smaller ones, until every component
    is a star. That takes about as many steps as the logarithm of the
    longest path. Each step is stored below ``folder``.
    """
    spark = links.sparkSession
    now, mark, step = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), None, 0
    while True:
        path = f"{folder}/{step}"
        now.write.parquet(path)
        now, step = spark.read.parquet(path), step + 1
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = seen
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
