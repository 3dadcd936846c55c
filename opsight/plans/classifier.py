"""Maximum-entropy document classifier on labelled samples.

Raw input: ``training_samples(sample_id, line)`` where a line is
``category token token ...``. The classifier is a multinomial logistic
regression (the maximum-entropy model) over bag-of-words counts of the
tokens seen at least ``cutoff`` times; category ``1`` means positive.
Scored text is split at white space with case kept, and unknown tokens
are ignored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.render import text_value_line
from opsight.plans.posts import english_posts, read_posts
from opsight.session import run_dir
from opsight.sinks.batch import store
from opsight.sources.batch import read_table

CUTOFF = 2
ITERATIONS = 30
POSITIVE = "1"
WHITESPACE = r"\s+"


def parse_samples(samples: DataFrame) -> DataFrame:
    """``category`` and feature ``tokens`` of each sample line (split at white-space runs)."""
    parts = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), WHITESPACE, -1)
    return samples.select(
        "sample_id",
        F.get(parts, 0).alias("category"),
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))).alias("tokens"),
    ).filter(F.col("category") != "")


def vocabulary(parsed: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Tokens whose total occurrences over all samples reach the cutoff (repeats count)."""
    return (
        parsed.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= cutoff)
    )


def train(parsed: DataFrame, cutoff: int = CUTOFF, iterations: int = ITERATIONS) -> PipelineModel:
    """Fit the classifier; the returned model scores a ``text`` column.

    The model adds ``prediction`` (class index), ``probability`` and
    ``predicted_category``.
    """
    vocab_df = vocabulary(parsed, cutoff)
    terms = [r["token"] for r in vocab_df.orderBy(F.desc("occurrences"), "token").collect()]
    tokenizer = RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=WHITESPACE, gaps=True, toLowercase=False)
    vectorizer = CountVectorizerModel.from_vocabulary(terms or [""], inputCol="_tokens", outputCol="_features")
    indexer = StringIndexer(inputCol="category", outputCol="_label", stringOrderType="alphabetAsc").fit(parsed)
    training = parsed.withColumn("text", F.array_join("tokens", " "))
    features = vectorizer.transform(tokenizer.transform(indexer.transform(training)))
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", family="multinomial", maxIter=iterations, regParam=0.0
    )
    fitted = lr.fit(features)
    to_category = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    return PipelineModel(stages=[tokenizer, vectorizer, fitted, to_category])


def label(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Add ``label``: 1 when the most probable category is the positive one, else 0."""
    scored = model.transform(docs)
    return scored.withColumn("label", F.when(F.col("predicted_category") == POSITIVE, 1).otherwise(0).cast("int"))


def holdout_accuracy(parsed: DataFrame, folds: int = 5) -> DataFrame:
    """Train on samples with ``sample_id % folds != 0`` and score the rest that have tokens."""
    train_part = parsed.filter(F.col("sample_id") % folds != 0)
    test_part = parsed.filter((F.col("sample_id") % folds == 0) & (F.size("tokens") > 0))
    model = train(train_part)
    scored = label(model, test_part.withColumn("text", F.array_join("tokens", " ")))
    truth = F.when(F.col("category") == POSITIVE, 1).otherwise(0)
    return scored.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg((F.col("label") == truth).cast("double")).alias("accuracy"),
    )


def classify_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Label every English post with text (repeated deliveries included)."""
    return label(model, english_posts(posts).select("line_id", "text")).select("line_id", "text", "label")


def save(model: PipelineModel, path: str) -> None:
    """Store the model; fails if ``path`` exists, so nothing is overwritten."""
    model.write().save(path)


def load(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """A stored classifier, read in the given session (by default the active one)."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


def run_classify(model: PipelineModel, posts: DataFrame, out_path: str) -> DataFrame:
    """Label English posts, store the labels as ``out_path`` with ``_rows`` and export ``text,label`` lines from there."""
    labelled = store(classify_posts(model, posts), f"{out_path}_rows")
    labelled.select(text_value_line("text", "label").alias("value")).write.mode("errorifexists").text(out_path)
    return labelled


def run_classify_report(model: PipelineModel, posts: DataFrame, out_path: str) -> DataFrame:
    """Label English posts, print each label and save only the texts to a text folder.

    Labels are printed by the tasks that compute them (to each executor's
    output), so no label passes through the driver. Posts are labelled once;
    the labels are stored as ``out_path`` with ``_rows``.
    """
    labelled = store(classify_posts(model, posts), f"{out_path}_rows")

    def print_labels(rows) -> None:  # runs in the tasks; shipped with the job, no package needed there
        for row in rows:
            print(f"{row['line_id']}\t{row['label']}")

    labelled.select("line_id", "label").foreachPartition(print_labels)
    labelled.select(F.col("text").alias("value")).write.mode("errorifexists").text(out_path)
    return labelled


# (spark, data_dir) forms

def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_samples(read_table(spark, data_dir, "training_samples"))


def classifier_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary(_samples(spark, data_dir))


def classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the classifier; one row describing the stored model."""
    parsed = _samples(spark, data_dir)
    model = train(parsed)
    path = run_dir(spark, "classifier")
    save(model, path)
    lr = model.stages[2]
    return spark.createDataFrame(
        [(path, len(model.stages[1].vocabulary), lr.numClasses, lr.summary.totalIterations)],
        "model_path string, vocabulary int, classes int, iterations int",
    )


def post_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled English posts, after training on the samples and exporting ``text,label`` lines."""
    model = train(_samples(spark, data_dir))
    return run_classify(model, read_posts(spark, data_dir), f"{run_dir(spark, 'post_classify')}/labels")


def post_classify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled English posts, after printing each label and saving only the texts."""
    model = train(_samples(spark, data_dir))
    return run_classify_report(model, read_posts(spark, data_dir), f"{run_dir(spark, 'post_classify_report')}/texts")


def classify_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a trained model, then load it in a new session and score the posts."""
    path = run_dir(spark, "classifier")
    save(train(_samples(spark, data_dir)), path)
    other = spark.newSession()
    model = load(path, other)
    return classify_posts(model, read_posts(other, data_dir)).select("line_id", "label")


def classifier_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_accuracy(_samples(spark, data_dir))
