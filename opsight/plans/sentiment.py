"""Sentence splitting and lexicon sentiment of English posts.

A post's sentiment is that of its longest sentence. A sentence is scored
from 0 (very negative) to 4 (very positive) by summing the weights of its
words found in a word-weight lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.render import text_value_line
from opsight.functions.text import letter_words, longest, sentences
from opsight.operators.filters import keyword_match, label_polarity
from opsight.plans.posts import english_posts, read_posts, stored_posts
from opsight.session import run_dir
from opsight.sinks.batch import store
from opsight.sources.batch import read_table

def score_class(total: Column) -> Column:
    """Map a weight sum to a class: <=-3 -> 0, <=-1 -> 1, <1 -> 2, <3 -> 3, else 4."""
    return (
        F.when(total <= -3, 0)
        .when(total <= -1, 1)
        .when(total < 1, 2)
        .when(total < 3, 3)
        .otherwise(4)
        .cast("int")
    )


def _summed(lexicon: DataFrame) -> DataFrame:
    # A word listed twice counts with the sum of its weights.
    return lexicon.groupBy("word").agg(F.sum("weight").alias("weight"))


def score_texts(df: DataFrame, text_col: str, key_cols: list[str], lexicon: DataFrame, out: str = "score") -> DataFrame:
    """Add the sentiment class of ``text_col`` to every row.

    The words are joined with the lexicon and their weights summed per row;
    ``key_cols`` tell the rows apart. Null texts and texts without a listed
    word have a sum of 0.
    """
    words = df.select(*key_cols, F.explode(letter_words(text_col)).alias("word"))
    sums = words.join(_summed(lexicon), "word").groupBy(*key_cols).agg(F.sum("weight").alias("_s"))
    return (
        df.join(sums, key_cols, "left")
        .withColumn(out, score_class(F.coalesce(F.col("_s"), F.lit(0.0))))
        .drop("_s")
    )


def post_sentences_of(posts: DataFrame) -> DataFrame:
    """One row per sentence of every English post with text: line_id, pos, sentence."""
    eng = english_posts(posts, with_text=True)
    return eng.select("line_id", F.posexplode(sentences("text")).alias("pos", "sentence")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def longest_sentences(posts: DataFrame) -> DataFrame:
    """Each English post's longest sentence (first on a tie) and its length in code points."""
    eng = english_posts(posts, with_text=False)
    best = longest(sentences("text"))
    return eng.select("line_id", "text", best.alias("sentence")).select(
        "line_id", "text", "sentence", F.coalesce(F.length("sentence"), F.lit(0)).cast("int").alias("length")
    )


def sentence_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment class of every sentence of English posts."""
    return score_texts(post_sentences_of(posts), "sentence", ["line_id", "pos"], lexicon).select("line_id", "pos", "score")


def post_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each English post scored by its longest sentence; 0 without a sentence."""
    best = longest_sentences(posts)
    scored = score_texts(best, "sentence", ["line_id"], lexicon, out="_score")
    return scored.select(
        "line_id", "text", F.when(F.col("sentence").isNull(), F.lit(0)).otherwise(F.col("_score")).alias("score")
    )


def keyword_scores(scored: DataFrame, keyword: str = "delay") -> DataFrame:
    """Scored posts whose text holds the keyword ignoring case, with their polarity."""
    return scored.filter(keyword_match("text", keyword, ignore_case=True)).withColumn(
        "polarity", label_polarity("score")
    )


def polarity_counts(labelled: DataFrame) -> DataFrame:
    """Numbers of positive and negative rows; a side with no rows is 0."""
    return labelled.agg(
        F.count_if(F.col("polarity") == "positive").alias("positive"),
        F.count_if(F.col("polarity") == "negative").alias("negative"),
    )


def run_post_sentiment(posts: DataFrame, lexicon: DataFrame, out_path: str, show=print) -> DataFrame:
    """Report the number of English posts and export ``text,score`` lines (UTF-8).

    The scores are stored beside the export, as ``out_path`` with ``_rows``;
    the number, the export and the returned frame are read from there.
    """
    scored = store(post_scores(posts, lexicon), f"{out_path}_rows")
    show(f"english posts: {scored.count()}")
    lines = scored.select(text_value_line(F.coalesce("text", F.lit("")), "score").alias("value"))
    lines.write.mode("errorifexists").text(out_path)
    return scored


def run_keyword_sentiment(posts: DataFrame, lexicon: DataFrame, out_path: str, keyword: str = "delay", show=print) -> DataFrame:
    """Print the count of each polarity and export the scored texts.

    The matches are stored beside the export, as ``out_path`` with
    ``_rows``; the counts, the export and the returned frame come from there.
    """
    labelled = store(keyword_scores(post_scores(posts, lexicon), keyword), f"{out_path}_rows")
    show(polarity_counts(labelled).first())
    labelled.select(text_value_line("text", "score").alias("value")).write.mode("errorifexists").text(out_path)
    return labelled


# (spark, data_dir) forms

def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_weights")


def post_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_sentences_of(read_posts(spark, data_dir))


def post_longest_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_sentences(read_posts(spark, data_dir)).select("line_id", "sentence", "length")


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentence_scores(read_posts(spark, data_dir), _lexicon(spark, data_dir))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of English posts, after reporting their number and exporting ``text,score`` lines."""
    folder = run_dir(spark, "post_sentiment")
    return run_post_sentiment(stored_posts(spark, data_dir, folder), _lexicon(spark, data_dir), f"{folder}/scores")


def keyword_sentiment(spark: SparkSession, data_dir: str, keyword: str = "delay") -> DataFrame:
    """Scored keyword posts, after printing the polarity counts and exporting the texts."""
    folder = run_dir(spark, "keyword_sentiment")
    return run_keyword_sentiment(stored_posts(spark, data_dir, folder), _lexicon(spark, data_dir), f"{folder}/scores", keyword)


def keyword_polarity_counts(spark: SparkSession, data_dir: str, keyword: str = "delay") -> DataFrame:
    scored = post_scores(read_posts(spark, data_dir), _lexicon(spark, data_dir))
    return polarity_counts(keyword_scores(scored, keyword))
