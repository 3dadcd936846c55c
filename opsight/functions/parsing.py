"""Strict parsing of delimited text into typed columns.

All helpers are built from Spark SQL expressions so they stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer written with an optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Characters Java's String.trim removes: every code point up to U+0020.
JAVA_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Zero-padded millisecond timestamp, e.g. 2024-03-01 07:33:14.569.
MILLIS_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
MILLIS_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Zero-padded second timestamp, e.g. 2024-03-01 00:05:11.
SECONDS_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SECONDS_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
# ISO-8601 UTC instant as posts carry it, e.g. 2024-03-01T01:03:04Z.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split at every occurrence of a one-character separator, keeping empty fields."""
    regex = "\\t" if sep == "\t" else "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep
    return F.split(col_of(line), regex, -1)


def field(fields: Column, pos: int) -> Column:
    """0-based field of a split line; null when the line is too short."""
    return F.get(fields, pos)


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020, as Java's trim does."""
    return F.regexp_replace(col_of(c), JAVA_TRIM_PATTERN, "")


def strict_long(c: Column | str) -> Column:
    """64-bit integer from text with an optional sign and ASCII digits, else null.

    Spark's own cast also accepts surrounding spaces; the pattern rules
    those out, and ``try_cast`` turns out-of-range values into null.
    """
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


# An integer surrounded by characters up to U+0020, captured without them.
PADDED_INTEGER_PATTERN = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"


def lenient_long(c: Column | str) -> Column:
    """Integer after removing characters up to U+0020 at both ends, else null.

    One anchored pattern both trims and validates, so each field is
    scanned once.
    """
    digits = F.regexp_extract(col_of(c), PADDED_INTEGER_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def _strict_timestamp(c: Column, pattern: str, fmt: str) -> Column:
    return F.when(c.rlike(pattern), F.try_to_timestamp(c, F.lit(fmt)))


def strict_millis_ts(c: Column | str) -> Column:
    """A real calendar time written exactly ``yyyy-MM-dd HH:mm:ss.SSS``, else null."""
    return _strict_timestamp(col_of(c), MILLIS_TS_PATTERN, MILLIS_TS_FORMAT)


def strict_seconds_ts(c: Column | str) -> Column:
    """A real calendar time written exactly ``yyyy-MM-dd HH:mm:ss``, else null."""
    return _strict_timestamp(col_of(c), SECONDS_TS_PATTERN, SECONDS_TS_FORMAT)


def iso_utc_ts(c: Column | str) -> Column:
    """A ``yyyy-MM-ddTHH:mm:ssZ`` instant, else null."""
    return _strict_timestamp(col_of(c), ISO_UTC_PATTERN, ISO_UTC_FORMAT)


def date_in_name(path: Column | str) -> Column:
    """The ``yyyy-MM-dd`` date embedded in the last path segment, else null."""
    text = F.regexp_extract(col_of(path), r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1)
    return F.try_to_date(text, "yyyy-MM-dd")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero, as a double.

    A span that ends before it starts is negative: -90 seconds is -1.0.
    """
    millis = F.unix_millis(col_of(end)) - F.unix_millis(col_of(start))
    whole = F.when(millis >= 0, F.floor(millis / 60000)).otherwise(F.ceil(millis / 60000))
    return whole.cast("double")


def parse_once(df: DataFrame, keep: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """Project parsed fields through a one-row generator.

    Filters on parsed fields cannot be pushed below a generator, so each
    line is parsed exactly once even when several predicates refer to the
    parsed values, and code generation stays small.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
