"""A maximum-entropy classifier whose vocabulary may be larger than any machine's memory.

The weights are a table with a row for each token. They are learned by
L-BFGS, and everything that method remembers (past steps and gradients)
stands in the same row, so a step needs only sums over the table: the dot
products of these columns. From them the driver works out how to combine
the columns into the next direction. It never holds anything of the
vocabulary's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.plans.classifier import CUTOFF, parse_samples, vocabulary
from opsight.session import run_dir
from opsight.sinks.batch import store
from opsight.sources.batch import read_table

PENALTY = 0.001
TOLERANCE = 0.005  # share by which the loss may exceed the lowest possible
MEMORY = 5  # steps remembered
_SIZES = [2.0 ** (i / 2) for i in range(-12, 13)]  # lengths of a step that are tried


def _combined(classes: int, parts: Mapping[str, float]) -> Column:
    """The weighted sum of array columns with an entry for each class."""
    return F.array(*[sum((F.lit(float(c)) * F.get(name, k) for name, c in parts.items()), F.lit(0.0)) for k in range(classes)])


def _log_sum(scores: Column) -> Column:
    top = F.array_max(scores)
    return top + F.log(F.aggregate(scores, F.lit(0.0), lambda total, score: total + F.exp(score - top)))


def _dots(state: DataFrame, names: Sequence[str]) -> np.ndarray:
    """The dot product of every two columns, in one pass; each task sends one small matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), len(names)))
        for batch in batches:
            values = np.stack([batch.column(name).flatten().to_numpy() for name in names])
            total += values @ values.T
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["dots"])

    parts = state.select(*names).mapInArrow(multiply, "dots array<double>").select(F.posexplode("dots")).groupBy("pos").agg(F.sum("col").alias("dot"))
    return np.array([r["dot"] for r in parts.orderBy("pos").collect()]).reshape(len(names), len(names))


def direction(dots: np.ndarray, steps: int) -> np.ndarray:
    """The next L-BFGS direction as factors of the columns: past steps, past changes of the gradient, gradient, weights."""
    factors, shares = np.zeros(len(dots)), np.zeros(steps)
    factors[2 * steps] = -1.0
    for i in reversed(range(steps)):
        shares[i] = factors @ dots[:, i] / dots[i, steps + i]
        factors[steps + i] -= shares[i]
    if steps:
        last = steps - 1
        factors *= dots[last, steps + last] / dots[steps + last, steps + last]
    for i in range(steps):
        factors[i] += shares[i] - factors @ dots[:, steps + i] / dots[i, steps + i]
    return factors


def learn_term_weights(
    parsed: DataFrame, folder: str, cutoff: int = CUTOFF, penalty: float = PENALTY, tolerance: float = TOLERANCE, most_steps: int = 100
) -> DataFrame:
    """Weights of every category and token seen at least ``cutoff`` times: ``category``, ``token``, ``weight``.

    ``parsed`` comes from ``parse_samples``; samples without tokens are left
    out. The loss is the mean negative log probability of a sample's own
    category plus ``penalty`` (above 0) times the sum of squared weights.
    Learning stops when the gradient proves that the loss is at most
    ``tolerance`` above the lowest possible. Categories are taken to be few;
    tokens and samples may be any number. All steps are stored below
    ``folder``, the result as ``folder/weights``.
    """
    samples = store(parsed.filter(F.size("tokens") > 0).select(F.monotonically_increasing_id().alias("sample"), "category", "tokens"), f"{folder}/samples")
    names = sorted(r["category"] for r in samples.select("category").distinct().collect())  # few
    classes, number = len(names), samples.count()
    terms = samples.select("sample", F.explode("tokens").alias("token")).groupBy("sample", "token").agg(F.count(F.lit(1)).alias("n"))
    terms = store(terms.join(vocabulary(samples, cutoff), "token", "left_semi"), f"{folder}/terms")
    if not number:
        return store(samples.sparkSession.createDataFrame([], "category string, token string, weight double"), f"{folder}/weights")

    def gradient(scored: DataFrame) -> DataFrame:
        """By token, how the mean loss changes with its weights."""
        all_scores = _log_sum(F.col("scores"))
        error = F.array(*[F.exp(F.get("scores", k) - F.col("_all")) - (F.col("category") == name).cast("double") for k, name in enumerate(names)])
        errors = scored.withColumn("_all", all_scores).select("sample", error.alias("error"))
        return terms.join(errors, "sample").groupBy("token").agg(F.array(*[F.sum(F.col("n") * F.get("error", k)) / number for k in range(classes)]).alias("slope"))

    zeros = F.array(*[F.lit(0.0)] * classes)
    scored = samples.select("sample", "category", zeros.alias("scores"))
    state = store(gradient(scored).select("token", F.col("slope").alias("gradient"), zeros.alias("weights")), f"{folder}/state0")
    loss, past = float(np.log(classes)), []
    for step in range(1, most_steps + 1):
        columns = [*(f"step{i}" for i in past), *(f"change{i}" for i in past), "gradient", "weights"]
        dots = _dots(state, columns)
        # The penalty bends the loss at least this much, which bounds how far it can still fall.
        above = dots[-2, -2] / (4 * penalty)
        if above <= tolerance * (loss - above):
            break
        factors = direction(dots, len(past))
        move = state.select("token", _combined(classes, dict(zip(columns, factors))).alias("move"))
        moved = terms.join(move, "token").groupBy("sample").agg(F.array(*[F.sum(F.col("n") * F.get("move", k)) for k in range(classes)]).alias("moved"))
        scored = scored.join(moved, "sample", "left").select("sample", "category", "scores", F.coalesce("moved", zeros).alias("moved"))
        scored = store(scored, f"{folder}/scores{step}")

        tried = scored.withColumn("size", F.explode(F.array(*map(F.lit, _SIZES))))
        tried = tried.withColumn("scores", F.zip_with("scores", "moved", lambda score, more: score + F.col("size") * more))
        own = F.get("scores", F.array_position(F.array(*map(F.lit, names)), F.col("category")).cast("int") - 1)
        means = dict(tried.groupBy("size").agg(F.avg(_log_sum(F.col("scores")) - own)).collect())  # one row a size
        squares = [dots[-1, -1] + 2 * size * (factors @ dots[:, -1]) + size**2 * (factors @ dots @ factors) for size in _SIZES]
        losses = np.array([means[size] for size in _SIZES]) + penalty * np.array(squares)
        size, loss = _SIZES[int(losses.argmin())], float(losses.min())
        scored = scored.select("sample", "category", _combined(classes, {"scores": 1.0, "moved": size}).alias("scores"))
        kept = past[-(MEMORY - 1) :]
        weights = _combined(classes, {"weights": 1.0, "move": size})
        after = state.join(move, "token").join(gradient(scored), "token").withColumn("new_weights", weights)
        after = after.withColumn("new_gradient", _combined(classes, {"slope": 1.0, "new_weights": 2 * penalty}))
        state = after.select(
            "token", *(f"{kind}{i}" for kind in ("step", "change") for i in kept),
            _combined(classes, {"move": size}).alias(f"step{step}"), _combined(classes, {"new_gradient": 1.0, "gradient": -1.0}).alias(f"change{step}"),
            F.col("new_gradient").alias("gradient"), F.col("new_weights").alias("weights"),
        )
        state, past = store(state, f"{folder}/state{step}"), [*kept, step]
    each = F.inline(F.arrays_zip(F.array(*map(F.lit, names)).alias("category"), F.col("weights").alias("weight")))
    return store(state.select("token", each).select("category", "token", "weight"), f"{folder}/weights")


def classifier_term_weights(spark: SparkSession, data_dir: str, penalty: float = PENALTY) -> DataFrame:
    """The weight of every category and vocabulary token, learned from all labelled samples."""
    return learn_term_weights(parse_samples(read_table(spark, data_dir, "training_samples")), run_dir(spark, "term_weights"), penalty=penalty)
