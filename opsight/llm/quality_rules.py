"""Rules that reject poor documents, with cutoffs that spare good ones.

A few counts describe each document. Fixed base rules reject texts that are
too short or repeat themselves. Further rules compare rates with cutoffs
that are learned from labelled documents. A cutoff is used only where the
exact binomial test shows, for every language by itself, that it rejects at
most an allowed share of the good documents. All of it is built from column
expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.llm.texts import read_documents
from opsight.session import run_dir, table_path

_BLANKS = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 8

# Rates that a cutoff applies to, each as a count and the count it is a share of, and the cutoffs tried, from the most lenient to the strictest.
RATES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
    "stuttered words": ("n_stuttered", "n_words"),
}
CUTOFFS = [0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is mentioned."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many of the ``words`` lie in a run of ``window`` words that occurs at least twice, the first included."""

    def covered(runs: Column) -> Column:
        """Words covered by the runs that have an equal one, from the runs in order of hash and place."""
        twins = F.filter(runs, lambda r, i: (F.get(runs, i - 1)["h"] == r["h"]) | (F.get(runs, i + 1)["h"] == r["h"]))
        places = F.array_sort(F.transform(twins, lambda r: r["at"]))
        steps = _let(places, lambda p: F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(window)), F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda i: F.xxhash64(F.slice(hashes, i, window)))
        return F.when(F.size(hashes) <= window, 0).otherwise(
            _let(
                runs,
                lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(
                    _let(F.array_sort(F.transform(r, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), covered)
                ),
            )
        )

    return _let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules use. Null and empty texts have zeros.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``word_chars`` counts the characters of all words, ``n_stuttered`` the
    words that equal the one before.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")

    from_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_stuttered"),
        ),
    )
    from_lines = _let(
        lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    )
    symbols = F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long")
    return F.struct(from_words.alias("w"), from_lines.alias("l"), symbols.alias("n_symbols"))


def with_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of ``text_counts`` as columns.

    The counts come from a generator of one row: filters on them stay above
    it, so each text is counted once and not once for every filter.
    """
    return docs.select(*keep, F.explode(F.array(text_counts(F.col("text")))).alias("counts")).select(*keep, "counts.w.*", "counts.l.*", "counts.n_symbols")


def base_failed() -> Column:
    """True for texts of under 20 words and those of which over 30 % of the words are repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def log_binomial_cdf(k: Column, n: Column, share: float) -> Column:
    """The logarithm of the chance of at most ``k`` successes in ``n`` trials, exact for ``k`` below ``n * share``.

    Terms are added from the first to the ``k``-th, each relative to the one
    after it, so that nothing underflows.
    """
    first = F.struct((n * F.log(F.lit(1 - share))).alias("t"), F.lit(1.0).alias("s"))

    def add(state: Column, i: Column) -> Column:
        step = F.log((n - i + 1) / i * (share / (1 - share)))
        return F.struct((state["t"] + step).alias("t"), (state["s"] * F.exp(-step) + 1).alias("s"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, first, add, lambda state: state["t"] + F.log(state["s"]))


def safe_cutoffs(counted: DataFrame, labels: DataFrame, allowed: float = 0.05, risk: float = 0.05) -> DataFrame:
    """For each language and rate the cutoff to use: ``lang``, ``rate``, ``cutoff``.

    The labelled documents (``labels``: ``doc_id`` and ``quality``, 1 for
    good) are a holdout: no rule was fitted to them. The rates share
    ``allowed``, the largest share of a language's good documents that may
    be rejected, evenly. With a chance of at least ``1 - risk`` all cutoffs
    keep to it: ``risk`` is divided among languages and rates, and within
    each the cutoffs are tested from the most lenient on, up to the first
    that fails. Of those that pass, the one that parts bad from good
    documents best is used. Languages with too few labels get no cutoff.
    Documents with no or several different labels are left out.
    """
    share = allowed / len(RATES)
    marked = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most")).filter("good = most")
    rated = F.explode(F.array(*(F.struct(F.lit(name).alias("rate"), F.coalesce(F.try_divide(*of), F.lit(0.0)).alias("value")) for name, of in RATES.items())))
    known = counted.filter(~base_failed()).join(marked, "doc_id").select("lang", "good", rated.alias("r"))
    over = [F.count(F.when((F.col("r.value") > c) & (F.col("good") == g), 1)).alias(f"k{g}_{i}") for i, c in enumerate(CUTOFFS) for g in (0, 1)]
    totals = known.groupBy("lang", F.col("r.rate").alias("rate")).agg(F.sum("good").alias("n1"), F.sum(1 - F.col("good")).alias("n0"), *over)
    tests = F.posexplode(F.array(*(F.struct(F.lit(c).alias("cutoff"), F.col(f"k1_{i}").alias("k1"), F.col(f"k0_{i}").alias("k0")) for i, c in enumerate(CUTOFFS))))
    groups = totals.agg(F.count("*").alias("groups"))  # one row
    tested = totals.crossJoin(F.broadcast(groups)).select("lang", "rate", "n1", "n0", "groups", tests.alias("place", "t")).select("*", "t.*")
    passed = (F.col("k1") < F.col("n1") * share) & (log_binomial_cdf(F.col("k1"), F.col("n1"), share) <= F.log(F.lit(risk) / F.col("groups")))
    earlier = Window.partitionBy("lang", "rate").orderBy("place")
    gain = F.coalesce(F.try_divide("k0", "n0"), F.lit(0.0)) - 10 * F.try_divide("k1", "n1")
    usable = tested.withColumn("usable", F.min(F.coalesce(passed, F.lit(False))).over(earlier)).filter("usable").withColumn("gain", gain).filter("gain > 0")
    return usable.groupBy("lang", "rate").agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff"))


def judge(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their counts (and ``lang``)."""
    by_lang = cutoffs.groupBy(F.col("lang").alias("of_lang")).agg(F.map_from_entries(F.collect_list(F.struct("rate", "cutoff"))).alias("cutoffs"))
    over = reduce(lambda a, b: a | b, (F.coalesce(F.try_divide(*of) > F.col("cutoffs")[name], F.lit(False)) for name, of in RATES.items()))
    judged = counted.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left").withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & ~over).drop("of_lang", "cutoffs")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document. The counts are stored once, then used for the cutoffs and the verdicts."""
    stored = f"{run_dir(spark, 'quality_rules')}/counts"
    with_counts(read_documents(spark, data_dir), "doc_id", "lang").write.parquet(stored)
    counted = spark.read.parquet(stored)
    cutoffs = safe_cutoffs(counted, spark.read.parquet(table_path(data_dir, "labels")))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(counted, cutoffs).select(*base, "n_lines", "n_stuttered")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns; texts are read twice and never shuffled."""
    spark, stored = docs.sparkSession, run_dir(docs.sparkSession, "quality_rules")
    with_counts(docs, "doc_id", "lang").write.parquet(f"{stored}/counts")
    safe_cutoffs(spark.read.parquet(f"{stored}/counts"), labels).write.parquet(f"{stored}/cutoffs")
    cutoffs = spark.read.parquet(f"{stored}/cutoffs")
    whole = docs.select(F.struct("*").alias("doc"), "text", "lang")
    return judge(with_counts(whole, "doc", "lang"), cutoffs).filter("kept").select("doc.*")
