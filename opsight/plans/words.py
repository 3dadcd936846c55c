"""Word statistics over plain text files.

Raw input: ``text_lines(line_id, file_name, line)``, the lines of gzipped
review files. Words are the pieces between single spaces, with case,
punctuation and every other character kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.render import pair_line
from opsight.functions.text import space_tokens
from opsight.operators.topk import top_k
from opsight.session import run_dir
from opsight.sources.batch import read_compressed, read_table


def tokens(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row (``word``) per space-separated token of every line."""
    return lines.select(F.explode(space_tokens(text_col)).alias("word"))


def word_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Occurrences of every distinct token, the empty token included.

    Frequent words are combined per task before the shuffle, so a skewed
    word distribution does not skew the reduce side.
    """
    return tokens(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent non-empty words, ties by the word, ranked 1..k."""
    best = top_k(counts.filter(F.col("word") != ""), [F.desc("count"), F.asc("word")], k)
    return best.select("rank", "word", "count")


def distinct_words_approx(lines: DataFrame, rsd: float = 0.005, text_col: str = "line") -> DataFrame:
    """Estimated number of distinct non-empty words (HyperLogLog++)."""
    words = tokens(lines, text_col).filter(F.col("word") != "")
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("words"))


def heavy_hitters(
    lines: DataFrame,
    share: float = 0.01,
    slack: float = 0.0005,
    candidates: int = 256,
    tracked: int = 16384,
    buckets: int = 64,
    text_col: str = "line",
) -> DataFrame:
    """Words making up at least ``share`` of all non-empty occurrences, with estimated counts.

    Words are split into ``buckets`` disjoint groups by a hash of the word;
    each group keeps a frequent-items sketch of ``tracked`` counters
    (``approx_top_k``), built per task and merged, so memory stays bounded
    whatever the vocabulary and the merges run in parallel. A sketch's
    count error is a few ten-thousandths of its group's occurrences, hence
    of all occurrences. Words whose estimate reaches ``share - slack`` of
    the total are reported.
    """
    words = tokens(lines, text_col).filter(F.col("word") != "")
    per_bucket = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(word, {candidates}, {tracked})").alias("_top"),
    )
    # The total is summed over the bucket rows (one per bucket) before any explode.
    with_total = per_bucket.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    items = with_total.select("_total", F.explode("_top").alias("_item"))
    return items.filter(F.col("_item.count") >= F.col("_total") * (share - slack)).select(
        F.col("_item.item").alias("word"), F.col("_item.count").cast("double").alias("approx_count")
    )


def count_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Total number of lines of gzip-compressed (or plain) text files, empty lines included."""
    return read_compressed(spark, paths).agg(F.count(F.lit(1)).alias("lines"))


def run_word_count(lines: DataFrame, out_path: str, text_col: str = "line") -> DataFrame:
    """Count words and write one ``(word,count)`` line per word to a text folder."""
    counts = word_counts(lines, text_col)
    counts.select(pair_line("word", "count").alias("value")).write.mode("errorifexists").text(out_path)
    return counts


# (spark, data_dir) forms

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, after writing them as ``(word,count)`` lines."""
    return run_word_count(_lines(spark, data_dir), f"{run_dir(spark, 'word_count')}/counts")


def compressed_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).agg(F.count(F.lit(1)).alias("lines"))


def word_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(word_counts(_lines(spark, data_dir)))


def word_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_words_approx(_lines(spark, data_dir))


def word_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(_lines(spark, data_dir))
