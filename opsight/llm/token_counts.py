"""Token counts of documents."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.chunks import word_encoder
from opsight.llm.texts import by_bytes, ids_and_texts, read_documents

WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``vocabulary`` is the path of a file of the tokenizers library whose
    tokens never hold white space. Only lengths leave the tasks. Batches
    are balanced by bytes and every text is split at its blanks, so a long
    text costs no more memory at once than short ones. Begin, end and
    padding tokens are not added.

    A null text counts as an empty one, with no tokens; repeated rows each
    give a row; a null ``doc_id`` is kept.
    """
    words = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(words.value)
        for batch in by_bytes(batches):
            text = batch.column("text")
            sizes = pa.compute.binary_length(text).cast(pa.int64())
            tokens = pa.array(encoder.counts(text.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    return ids_and_texts(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of ``limit`` tokens."""
    counts = count_tokens(read_documents(spark, data_dir), vocabulary or vocabulary_file(WORD_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
