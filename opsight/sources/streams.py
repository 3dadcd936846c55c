"""Streaming readers.

A live feed lands as files in a folder; the file source picks up new files
in each micro-batch and records what it has read in the checkpoint, so a
restart neither loses nor repeats input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_stream_path(path: str) -> str:
    # The file stream source wants a folder or a glob; a single file becomes
    # a one-file glob.
    if path.endswith(".parquet") and not path.endswith("/") and "*" not in path and "[" not in path:
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def stream_parquet(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of parquet files as they appear under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(path))


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a parquet line table, taking its schema from the files present."""
    schema = spark.read.parquet(path).schema
    return stream_parquet(spark, path, schema, max_files_per_trigger)


def stream_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (``value``) of text files as they appear in ``folder`` or below it, with the ``file_path`` they come from."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))  # given as a URI
    return reader.load(folder).select("value", path.alias("file_path"))


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines (column ``value``) from a TCP socket.

    The socket source keeps no offsets, so it cannot replay after a failure;
    use it for demonstrations and prefer a file or broker feed in production.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
