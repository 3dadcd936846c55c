"""Session helpers shared by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every timestamp in the inputs is UTC; days, minutes and windows are
    computed in UTC so results do not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stream checkpoints, stored models and job tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the streaming
    checkpoint location). Without either, jobs fall back to a folder in the
    session's warehouse directory, the storage every executor already
    shares for tables.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = f"{warehouse.rstrip('/')}/_opsight_work"
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_dropped_after_use(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of every query run meanwhile as soon as that query ends.

    Otherwise they stay until the driver's garbage collector finds them. For
    jobs of many steps that each store their result.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous)


def table_path(data_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
