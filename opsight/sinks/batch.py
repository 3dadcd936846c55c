"""Batch sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from opsight.functions.render import to_delimited


def write_text(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """Write one UTF-8 text line per row, rendered by ``line``."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a result as parquet; by default fail if the path exists."""
    df.write.mode(mode).parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so that several outputs come from one computation, also after a lost executor."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def export_records(df: DataFrame, cols: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """Store rows rendered as comma-joined records in a columnar file set."""
    df.select(to_delimited(cols).alias("record")).write.mode(mode).parquet(path)


def append_table(spark: SparkSession, df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Append to a catalog table, creating it on first use.

    Columns are matched by position as in ``INSERT INTO``, so the frame is
    reordered to the table's column order first (partition column last).
    """
    if spark.catalog.tableExists(table):
        cols = [f.name for f in spark.table(table).schema.fields]
        df.select(*cols).write.insertInto(table)
    else:
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(table)


def preview(df: DataFrame, n: int = 20, schema: bool = False) -> None:
    """Print the schema or the first rows of a result."""
    if schema:
        df.printSchema()
    else:
        df.show(n, truncate=False)
