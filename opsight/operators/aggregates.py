"""Aggregations.

Every aggregate here keeps a fixed-width buffer so Spark plans it as a
partial (map-side) plus final hash aggregate: repeated keys are combined
before the shuffle, and a hot key costs one buffer per task, not one row
per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.parsing import col_of

_SHIFT = 10**18
_TS_BIAS = 10**17  # makes micro-second instants of years 0000-9999 non-negative


def _seq_then_time(seq: Column, ts: Column, latest_first: bool) -> Column:
    # Orders by seq, then by time, in one exact decimal(38,0) so min_by and
    # max_by keep a fixed-width buffer (a struct key would force a sort).
    micros = F.unix_micros(ts) + F.lit(_TS_BIAS)
    tiebreak = (F.lit(10**18 - 1) - micros) if latest_first else micros
    return seq.cast("decimal(38,0)") * F.lit(_SHIFT).cast("decimal(38,0)") + tiebreak.cast("decimal(38,0)")


def first_in_last_out(
    df: DataFrame,
    keys: Sequence[str],
    seq: str = "seq",
    ts: str = "swipe_ts",
    is_entry: str = "is_entry",
) -> DataFrame:
    """Per key: the time of the entry with the lowest seq and of the exit with the highest.

    Ties on seq go to the latest time on either side. The output has
    ``indate`` and ``outdate`` (null when that side is missing) and the
    counts of entries and exits.
    """
    s, t, e = F.col(seq), F.col(ts), F.col(is_entry)
    return df.groupBy(*keys).agg(
        F.min_by(t, F.when(e, _seq_then_time(s, t, latest_first=True))).alias("indate"),
        F.max_by(t, F.when(~e, _seq_then_time(s, t, latest_first=False))).alias("outdate"),
        F.count(F.when(e, 1)).alias("entries"),
        F.count(F.when(~e, 1)).alias("exits"),
    )


def funnel_counts(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row counting all rows and the rows meeting each predicate, in one pass."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in steps])


def count_by_key(df: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Occurrences of each key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def count_non_null_by(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Number of non-null values of ``col`` per key value (a null key is one group)."""
    return df.groupBy(key).agg(F.count(col).alias(out))


def representative_pair(a: Column | str, b: Column | str) -> Column:
    """Aggregate carrying two columns taken together from one row of the group.

    ``max_by`` over a hash of the pair picks a deterministic row while
    keeping a hash aggregate; the pair is packed so both values come from
    the same row.
    """
    a, b = col_of(a), col_of(b)
    packed = F.to_json(F.array(a, b))
    return F.max_by(packed, F.xxhash64(a, b))


def unpack_pair(packed: Column | str, first: str, second: str) -> list[Column]:
    p = F.from_json(col_of(packed), "array<string>")
    return [F.get(p, 0).alias(first), F.get(p, 1).alias(second)]
