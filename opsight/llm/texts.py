"""Reading document tables and cutting them into runs of ascending ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from opsight.session import table_path

LAST_KEY = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of documents below ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (bigint) and ``text``, with null texts as empty ones."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def by_bytes(batches: Iterable[pa.RecordBatch], most: int = 2 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that a batch holds about ``most`` bytes of ``column``.

    A single longer value makes a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.array([0 if n is None else n for n in pa.compute.binary_length(batch.column(column)).to_pylist()])
        group = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def run_count(spark: SparkSession) -> int:
    """How many runs to cut a table into: as many as a shuffle has partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_cuts(keys: DataFrame, key: str, runs: int) -> np.ndarray:
    """Ascending cut values that divide ``key`` into about ``runs`` parts of equal size.

    One aggregate over the key column; the result has at most ``runs`` values.
    """
    shares = [i / runs for i in range(1, runs)]
    found = keys.agg(F.percentile_approx(key, shares, 20 * runs).alias("c")).first()["c"] if shares else None
    return np.unique(np.array(found or [], dtype=np.int64))


def run_of(cuts: np.ndarray):
    """A column function from a key to the number of its run (see ``run_cuts``)."""

    @pandas_udf("int")
    def run(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(np.int64), side="right").astype(np.int32))

    return run
