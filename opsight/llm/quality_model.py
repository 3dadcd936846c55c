"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text is described by a few transformed statistics. For either class
their mean and covariance are estimated, the covariance shrunk towards the
pooled one and towards a multiple of the identity. A text's score is the
chance of the good class by the difference of the two log densities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from opsight.llm.texts import read_documents
from opsight.session import run_dir, table_path

_SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()\-]")
_ENDS = str.maketrans("", "", ".,;:!?")
_RUN = 200  # words among which distinct ones are counted; their share would fall with the length of a whole text
N_STATISTICS = 9


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text. Null and blank texts have those of no words.

    Shares are of the form log((part + a) / (rest + b)), which keeps short
    texts near the middle.
    """
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n = len(words)
    letters = "".join(words)

    def share(part: float, whole: float, expected: float) -> float:
        return float(np.log((part + 20 * expected) / (whole - part + 20 * (1 - expected))))

    pairs = list(zip(words, words[1:], words[2:]))
    bare = [w.translate(_ENDS) for w in words]
    return [
        share(len(_SYMBOL.findall(text)), len(letters), 0.01),
        share(sum(map(str.isupper, words)), n, 0.02),
        share(text.count("!"), len(text), 0.01),
        share(sum(map(str.__eq__, words, words[1:])), n, 0.01),
        share(len(pairs) - len(set(pairs)), len(pairs), 0.02),
        share(len(lines) - len(set(lines)), len(lines), 0.02),
        share(sum(w[-1] in ".,;:!?" for w in words), n, 0.15),
        share(sum(len(set(bare[i : i + _RUN])) for i in range(0, n, _RUN)), n, 0.7),
        float(np.log((len(letters) + 100) / (n + 20))),
    ]


def add_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the ``statistics`` of each text."""

    @pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return docs.select(*keep, described("text").alias("statistics"))


@dataclass(frozen=True)
class QualityModel:
    """For both classes the mean, the inverse Cholesky factor and the log determinant of the covariance."""

    means: np.ndarray
    inverses: np.ndarray
    log_determinants: np.ndarray
    log_odds: float
    lowest: np.ndarray
    highest: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The chance of the good class for each row of statistics.

        Values beyond all those of the labelled texts count as the nearest of them.
        """
        x = np.clip(statistics, self.lowest, self.highest)
        far = [((x - mean) @ inverse.T) ** 2 for mean, inverse in zip(self.means, self.inverses)]
        poor, good = (-0.5 * (d.sum(axis=1) + log) for d, log in zip(far, self.log_determinants))
        return 1 / (1 + np.exp(-np.clip(good - poor + self.log_odds, -500, 500)))


def fit(examples: DataFrame, pooled: float = 0.1, round_: float = 0.02) -> QualityModel | None:
    """Fit the model to ``examples`` with ``statistics`` and ``good`` (0 or 1).

    Each task sums up its examples; only those sums, whose size does not
    depend on the number of examples, come to the driver. ``pooled`` and
    ``round_`` are the weights of the pooled covariance and of the identity.
    Without examples of both classes there is no model.
    """
    size = N_STATISTICS

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lowest, highest = np.zeros((2, size + 1, size + 1)), np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column("statistics").to_pylist())
                good = batch.column("good").to_numpy()
                lowest, highest = np.minimum(lowest, x.min(axis=0)), np.maximum(highest, x.max(axis=0))
                x = np.column_stack([np.ones(len(x)), x])
                for k in (0, 1):
                    total[k] += x[good == k].T @ x[good == k]
        values = np.concatenate([total.ravel(), lowest, highest])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["place", "value"])

    moments = 2 * (size + 1) ** 2
    found = examples.select("statistics", F.col("good").cast("int")).mapInArrow(sums, "place int, value double").groupBy("place")
    merged = F.when(F.col("place") < moments, F.sum("value")).when(F.col("place") < moments + size, F.min("value")).otherwise(F.max("value"))
    values = np.array([r["v"] for r in found.agg(merged.alias("v")).orderBy("place").collect()])
    if not len(values):
        return None
    total = values[:moments].reshape(2, size + 1, size + 1)
    counts = total[:, 0, 0]
    if (counts < 2).any():
        return None
    means = total[:, 0, 1:] / counts[:, None]
    own = total[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    common = np.tensordot(counts / counts.sum(), own, 1)
    identity = np.eye(size) * max(np.trace(common) / size, 1e-9)
    covariances = (1 - pooled - round_) * own + pooled * common + round_ * identity
    factors = np.linalg.cholesky(covariances)
    logs = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QualityModel(means, np.linalg.inv(factors), logs, float(np.log(counts[1] / counts[0])), values[moments : moments + size], values[moments + size :])


def held_out() -> Column:
    """True for the quarter of documents, by a checksum of their id, whose labels are kept for tests."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def labelled(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of the documents to learn from. Documents with no or several different labels are left out."""
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most")).filter("good = most")
    return described.join(known.filter(~held_out()), "doc_id").select("statistics", "good")


def score(model: QualityModel | None, statistics_: Column) -> Column:
    """The score of a column of statistics; 1 for all without a model."""
    if model is None:
        return F.lit(1.0)

    @pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(values.tolist()).reshape(-1, N_STATISTICS)))

    return scored(statistics_)


def score_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Learn from the labelled documents that are not held out, and score all documents."""
    stored = f"{run_dir(spark, 'quality_model')}/statistics"
    add_statistics(read_documents(spark, data_dir), "doc_id").write.parquet(stored)
    described = spark.read.parquet(stored)
    model = fit(labelled(described, spark.read.parquet(table_path(data_dir, "labels"))))
    scored = described.select("doc_id", held_out().alias("held_out"), score(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns; texts are read twice and never shuffled."""
    model = fit(labelled(add_statistics(docs, "doc_id"), labels))
    scored = add_statistics(docs.select(F.struct("*").alias("doc"), "text"), "doc")
    return scored.filter(score(model, F.col("statistics")) >= threshold).select("doc.*")
