"""From raw documents to packed training sequences.

Each stage works on what the one before it has stored: rules and a
classifier reject poor documents, boilerplate lines go, of each group of
near duplicates one document stays, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm import line_dedup, ngram_join, packing, quality_model, quality_rules
from opsight.llm.texts import read_documents
from opsight.session import run_dir, table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, spark.read.parquet(table_path(data_dir, "labels")))


def apply_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier holds to be good."""
    return quality_model.keep_good(docs, spark.read.parquet(table_path(data_dir, "labels")))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; those left without text go. ``n_chars`` is counted anew."""
    cleaned = line_dedup.remove_widespread_lines(docs).filter("removed_lines = 0 or text <> ''")
    return cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of nearly equal documents the one with the smallest id."""
    return ngram_join.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("line dedup", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each to what the one before it has stored."""
    folder, docs = run_dir(spark, "corpus"), read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
