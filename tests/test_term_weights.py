"""Term weights against the loss computed plainly, on samples made up for the tests and on the given ones."""

from collections import Counter

import numpy as np

from opsight.plans import classifier as C
from opsight.plans import term_weights as T


def check(parsed, found, penalty):
    """The weights cover every category and term, and their loss is at most 1 % above the lowest possible."""
    samples = [(r.category, r.tokens) for r in parsed.collect() if r.tokens]
    counts = Counter(t for _, tokens in samples for t in tokens)
    terms = {t: i for i, t in enumerate(sorted(t for t, n in counts.items() if n >= 2))}
    names = {c: k for k, c in enumerate(sorted({c for c, _ in samples}))}
    rows = found.collect()
    assert len(rows) == len(terms) * len(names) == len({(r.category, r.token) for r in rows})
    weights, x, own = np.zeros((len(terms), len(names))), np.zeros((len(samples), len(terms))), np.zeros((len(samples), len(names)))
    for r in rows:
        weights[terms[r.token], names[r.category]] = r.weight
    for i, (category, tokens) in enumerate(samples):
        own[i, names[category]] = 1
        for t in tokens:
            if t in terms:
                x[i, terms[t]] += 1
    scores = x @ weights
    total = np.log(np.exp(scores).sum(axis=1))
    loss = (total - (scores * own).sum(axis=1)).mean() + penalty * (weights**2).sum()
    slope = x.T @ (np.exp(scores - total[:, None]) - own) / len(samples) + 2 * penalty * weights
    above = (slope**2).sum() / (4 * penalty)  # by strong convexity
    assert loss <= 1.01 * (loss - above)


def test_loss_is_close_to_the_lowest(spark, scratch):
    lines = ["1 good good fine", "1 good day", "0 bad day", "0 Bad bad fine", "0", "neutral day once", "neutral only-here", "1 good good fine", " 0  bad\tday "]
    table = spark.createDataFrame([(i % 8, line) for i, line in enumerate(lines)], "sample_id long, line string")  # an id comes twice
    parsed = C.parse_samples(table)
    check(parsed, T.learn_term_weights(parsed, f"{scratch}/a", penalty=0.01), 0.01)
    assert T.learn_term_weights(parsed.limit(0), f"{scratch}/b").count() == 0


def test_weights_of_the_given_samples(spark, sf001):
    parsed = C.parse_samples(spark.read.parquet(f"{sf001}/training_samples.parquet"))
    check(parsed, T.classifier_term_weights(spark, sf001), T.PENALTY)
