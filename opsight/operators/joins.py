"""Joins."""

from __future__ import annotations

from pyspark.sql import DataFrame


def keep_members(facts: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Facts whose key is among the members' keys (equi semi-join).

    Repeated member keys never multiply facts. No broadcast is forced:
    adaptive execution broadcasts the member side only when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
    keeps a shuffled join.
    """
    return facts.join(members.select(key), key, "left_semi")
