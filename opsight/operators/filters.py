"""Row filters and predicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.parsing import col_of, java_trim


def header_line(lines: DataFrame, order_col: str = "line_no", line_col: str = "line") -> Column:
    """The first line of a line table, as a scalar subquery.

    Spark runs it as a small separate job: the lowest line number is found
    from the number column alone, and the line is then fetched by a pushed
    equality filter, so the text column is not scanned twice.
    """
    first_no = lines.select(F.min(order_col)).scalar()
    return lines.filter(F.col(order_col) == first_no).select(F.min(line_col)).scalar()


def drop_header(lines: DataFrame, order_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Drop every line equal to the first line ignoring case, repeats included."""
    header = header_line(lines, order_col, line_col)
    return lines.filter(F.lower(F.col(line_col)) != F.lower(header))


def exclude_values(df: DataFrame, excluded: Mapping[str, Sequence[str]]) -> DataFrame:
    """Drop rows whose trimmed column value is on that column's list (case-sensitive)."""
    cond = F.lit(True)
    for name, values in excluded.items():
        if values:
            cond = cond & ~F.coalesce(java_trim(name).isin(list(values)), F.lit(False))
    return df.filter(cond)


def drop_missing_key(df: DataFrame, key: str, marker: str = "NA") -> DataFrame:
    """Drop rows whose key equals the missing-value marker, ignoring case."""
    return df.filter(F.upper(F.col(key)) != marker.upper())


def filter_language(df: DataFrame, lang_col: str, lang: str = "en", ignore_case: bool = True) -> DataFrame:
    """Keep one language, exactly or ignoring case."""
    c = F.col(lang_col)
    return df.filter(F.lower(c) == lang.lower() if ignore_case else c == lang)


def keyword_match(text: Column | str, keyword: str, ignore_case: bool = True) -> Column:
    """Literal substring test (never a pattern); null text never matches."""
    t = col_of(text)
    hit = F.lower(t).contains(keyword.lower()) if ignore_case else t.contains(keyword)
    return F.coalesce(hit, F.lit(False))


def any_keyword(text: Column | str, keywords: Sequence[str], ignore_case: bool = True) -> Column:
    """True when the text holds at least one keyword; an empty list matches every row."""
    if not keywords:
        return F.lit(True)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | keyword_match(text, k, ignore_case)
    return cond


def mask_unmatched(line: Column | str, keyword: str = "info") -> Column:
    """The line when it holds the keyword ignoring case, otherwise null."""
    c = col_of(line)
    return F.when(keyword_match(c, keyword, ignore_case=True), c)


def filter_cohort(
    df: DataFrame,
    gender: str = "male",
    ages: tuple[int, int] = (20, 25),
    years: Sequence[int] = (2007, 2008),
) -> DataFrame:
    """Gender lower-cased (not trimmed) equal to ``gender``, age in range, year on the list."""
    return df.filter(
        (F.lower("gender") == gender.lower())
        & F.col("age").between(ages[0], ages[1])
        & F.col("year").isin(list(years))
    )


def filter_time_range(df: DataFrame, ts_col: str, start, end) -> DataFrame:
    """Keep rows with ``start < ts < end``; both bounds are exclusive."""
    ts = F.col(ts_col)
    return df.filter((ts > F.lit(start)) & (ts < F.lit(end)))


def level_match(line: Column | str, level: str) -> Column:
    """The lower-cased line contains the lower-cased level anywhere."""
    return F.lower(col_of(line)).contains(level.lower())


def label_polarity(score: Column | str, threshold: int = 2) -> Column:
    """'positive' for a score at or above the threshold, else 'negative'."""
    return F.when(col_of(score) >= threshold, "positive").otherwise("negative")
