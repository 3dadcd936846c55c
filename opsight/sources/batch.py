"""Batch readers.

Raw inputs arrive either as text files (one row per line) or as parquet
tables that already hold one row per line with a line number. Both shapes
feed the same transforms.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from opsight.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per text line (column ``value``) of the given files or globs.

    Gzip files are decompressed transparently; a gzip file is not splittable,
    so each one is read by one task.
    """
    return spark.read.text(paths if isinstance(paths, str) else list(paths))


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines with an increasing ``line_no`` in file order (column ``line``).

    The numbers are not consecutive, but they grow along each file and from
    one file split to the next, so the first line has the lowest number.
    """
    return read_lines(spark, paths).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def read_compressed(spark: SparkSession, paths: str | Sequence[str], partitions: int | None = None) -> DataFrame:
    """Lines of gzip-compressed text, optionally spread over ``partitions`` tasks.

    Spreading costs a shuffle; it pays off only when later steps are heavy
    and there are fewer files than cores, so it is off by default.
    """
    lines = read_lines(spark, paths)
    return lines.repartition(partitions) if partitions else lines


def dated_globs(root: str, prefix: str, run_date: dt.date, days_back: int = 1) -> list[str]:
    """Globs ``root/yyyy/MM/<prefix>-yyyy-MM-dd*`` for the run date and the days before it."""
    globs = []
    for back in range(days_back, -1, -1):
        day = run_date - dt.timedelta(days=back)
        globs.append(f"{root.rstrip('/')}/{day:%Y}/{day:%m}/{prefix}-{day:%Y-%m-%d}*")
    return globs


def read_dated_files(
    spark: SparkSession, root: str, prefix: str, run_date: dt.date, days_back: int = 1
) -> DataFrame:
    """Lines (``value``, ``file_path``) of files uploaded on the run date and the day(s) before.

    Only the matching folders are listed, so a daily job never scans
    history. A day without files contributes nothing instead of failing.
    """
    frames = []
    for g in dated_globs(root, prefix, run_date, days_back):
        try:
            frames.append(read_lines(spark, g).withColumn("file_path", F.input_file_name()))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    if not frames:
        return spark.createDataFrame([], "value string, file_path string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def path_starts_with_any(path: Column, prefixes: Sequence[str]) -> Column:
    """True when ``path`` starts with one of the prefixes (pushed to the scan)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | path.startswith(p)
    return cond


def read_json(spark: SparkSession, paths: str | Sequence[str], schema=None) -> DataFrame:
    """JSON lines; with no schema the nested schema is inferred in an extra pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths if isinstance(paths, str) else list(paths))
