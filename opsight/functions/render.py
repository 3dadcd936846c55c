"""Render rows as delimited or templated text lines for export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsight.functions.parsing import col_of


def to_delimited(cols: Sequence[Column | str], sep: str = ",") -> Column:
    """Join values with ``sep``, without quoting; a null is written as ''.

    ``concat_ws`` would skip nulls and shift later values, so each value is
    cast to text and defaulted to the empty string first.
    """
    return F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols])


def pair_line(key: Column | str, value: Column | str) -> Column:
    """``(key,value)``, the layout of a word-count export."""
    return F.format_string("(%s,%s)", col_of(key), col_of(value))


def bracket_line(text: Column | str) -> Column:
    """``[text]``, the layout of a search export."""
    return F.format_string("[%s]", col_of(text))


def text_value_line(text: Column | str, value: Column | str) -> Column:
    """``text,value``, the layout of scored and labelled exports."""
    return F.format_string("%s,%s", col_of(text), col_of(value))


# Output layouts of event times: the attendance export and Java's Date.toString().
MILLIS_LAYOUT = "yyyy-MM-dd HH:mm:ss.SSS"
DATE_TOSTRING_LAYOUT = "EEE MMM dd HH:mm:ss zzz yyyy"


def format_event_time(ts: Column | str, layout: str = MILLIS_LAYOUT) -> Column:
    """Render a timestamp as text in the session time zone, for exports only."""
    return F.date_format(col_of(ts), layout)
