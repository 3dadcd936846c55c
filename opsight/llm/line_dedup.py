"""Removing lines that many sites share: menus, notices, licences and other boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.texts import read_documents
from opsight.session import run_dir

SITES = 10  # for very short lines, which unrelated texts share by chance; others need half as many
_SHORT_WORDS, _SHORT_BYTES = 4, 20  # lines below both are very short; bytes tell where a script has no blanks
_SKETCH = 10  # log2 of a sketch's slots; its estimates are off by about 3 %
_FREQUENT = 10_000
_NEAR = 0.15  # estimates this close to the limit are counted exactly


def _line_key(line: Column) -> Column:
    """A hash of a line without blanks at either end, even for very short lines and odd for others; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    short = (F.octet_length(bare) < _SHORT_BYTES) & (F.size(F.split(bare, r"\s+")) < _SHORT_WORDS)
    return F.when(bare != "", F.xxhash64(bare).bitwiseAND(F.lit(-2)) + F.when(short, 0).otherwise(1))


def _frequent(lines: DataFrame) -> DataFrame:
    """Lines that make up more than a ten-thousandth of all rows: fewer than ten thousand of them, however large the corpus."""
    most = lines.count() / _FREQUENT
    return lines.groupBy("line").agg(F.count("*").alias("n")).filter(F.col("n") > most).select("line")


def _of_listed(lines: DataFrame, listed: DataFrame, frequent: DataFrame) -> DataFrame:
    """``lines`` joined with ``listed`` by line, without sending the rows of a ``frequent`` line to one task."""
    often = listed.join(F.broadcast(frequent), "line", "left_semi")
    rest = lines.join(F.broadcast(frequent), "line", "left_anti")
    return lines.join(F.broadcast(often), "line").unionByName(rest.join(listed, "line"))


def widespread_lines(lines: DataFrame, frequent: DataFrame, sites: int = SITES) -> DataFrame:
    """Lines found on many sites: ``line`` and ``first``, the smallest document with it.

    Very short lines must be on at least ``sites`` sites, others on half as
    many. ``lines`` has ``line``, ``site`` and ``doc_id``; ``frequent`` lists
    lines with very many rows. One sketch of the sites of every line is
    merged from partial ones, so a line that fills a third of the corpus
    costs no more than others. Estimates near the limit are replaced by
    exact counts, which makes the result exact.
    """
    needed = F.when(F.col("line") % 2 == 0, F.lit(float(sites))).otherwise(sites / 2)
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH))).alias("sites"), F.min("doc_id").alias("first"))
    spread = spread.filter(F.col("sites") >= needed * (1 - _NEAR))
    near = spread.filter(F.col("sites") <= needed * (1 + _NEAR) + 1).select("line")
    exact = _of_listed(lines, near, frequent).select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("exact"))
    return spread.join(exact, "line", "left").filter(F.coalesce("exact", "sites") >= needed).select("line", "first")


def remove_widespread_lines(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """Documents without the lines that many sites share, and ``removed_lines``, their number.

    Very short lines go when at least ``sites`` sites have them, others from
    half as many. A site is a value of ``source`` (null counts as one). The document with
    the smallest id keeps such a line, so no text leaves the corpus for
    good, and groups of copies keep one whole copy. Every row stays, if need
    be with an empty text; null texts stay null. Rows without ``doc_id``
    count for the spread of their lines but are not changed. All other
    columns are passed on; a column ``removed_lines`` is replaced.
    """
    stored = run_dir(docs.sparkSession, "line_dedup")
    keys = F.array_distinct(F.array_compact(F.transform(F.split("text", "\n"), _line_key)))
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"), F.explode(keys).alias("line"))
        .write.parquet(f"{stored}/lines")
    )
    lines = docs.sparkSession.read.parquet(f"{stored}/lines")
    _frequent(lines).write.parquet(f"{stored}/frequent")
    frequent = docs.sparkSession.read.parquet(f"{stored}/frequent")
    widespread_lines(lines, frequent, sites).write.parquet(f"{stored}/widespread")
    widespread = docs.sparkSession.read.parquet(f"{stored}/widespread")
    drop = _of_listed(lines, widespread, frequent).filter(F.col("doc_id") != F.col("first")).groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("line").alias("drop"))
    found = docs.select(F.struct("*").alias("doc")).join(drop, F.col("doc.doc_id") == F.col("of_doc"), "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line: ~F.coalesce(F.array_contains("drop", _line_key(line)), F.lit(False)))
    changed = F.when(F.col("drop").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("drop").isNull() | F.col("doc.text").isNull(), 0).otherwise(F.size(F.split("doc.text", "\n")) - F.size(kept))
    cleaned = found.select("doc", F.struct(changed.alias("text"), removed.alias("lines")).alias("cleaned"))
    own = [F.col("cleaned.text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns if c != "removed_lines"]
    return cleaned.select(*own, F.col("cleaned.lines").alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the lines removed that many sources share."""
    return remove_widespread_lines(read_documents(spark, data_dir)).select("doc_id", "removed_lines", "text")
