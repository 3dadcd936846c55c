"""Daily attendance maintained continuously as swipe files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsight.operators.aggregates import first_in_last_out
from opsight.plans.attendance import (
    ATTENDANCE_COLUMNS,
    _reject_reason,
    _swipe_fields,
    complete_days,
    eligible_employees,
    read_attendance,
)
from opsight.session import run_dir, table_path, use_utc
from opsight.sinks.streams import ROCKSDB_PROVIDER, run, upsert_partitions
from opsight.sources.batch import read_table
from opsight.sources.streams import stream_table


def run_attendance_stream(
    spark: SparkSession,
    swipe_lines: DataFrame,
    roster_lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger_seconds: int | None = 60,
    state_partitions: int | None = None,
    state_provider: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Keep the attendance table current as swipe lines stream in.

    Valid swipes of eligible employees (the roster is a static input
    re-read each micro-batch) update a running first-entry/last-exit
    aggregate per employee and day held in the state store. Swipes may
    arrive weeks late, so no watermark drops them; the state holds one
    small entry per employee-day, the size of the table itself, so it is
    kept in the RocksDB state store by default rather than on the heap. Each
    micro-batch upserts the changed employee-days into the day-partitioned
    table, rewriting only the touched days, so a late swipe changes its
    row instead of adding one.
    """
    valid = _swipe_fields(swipe_lines).filter(_reject_reason().isNull())
    members = valid.join(eligible_employees(roster_lines).select("emp_id"), "emp_id", "left_semi")
    days = members.withColumn("entrydate", F.to_date("swipe_ts"))
    agg = first_in_last_out(days, ["entrydate", "emp_id"]).withColumnRenamed("emp_id", "empid")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = complete_days(batch).persist()  # the upsert reads them more than once
        upsert_partitions(batch.sparkSession, rows, table, ["entrydate", "empid"], "entrydate", f"{checkpoint}/staging/{batch_id}")
        rows.unpersist()

    writer = agg.writeStream.outputMode("update").foreachBatch(handle)
    return run(writer, checkpoint, trigger_seconds, state_partitions, state_provider)


def attendance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    base = run_dir(spark, "attendance_stream")
    source = stream_table(spark, table_path(data_dir, "swipe_lines"))
    roster = read_table(spark, data_dir, "roster_lines")
    run_attendance_stream(
        spark, source, roster, f"{base}/attendance", f"{base}/checkpoint", trigger_seconds=None,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return read_attendance(spark, f"{base}/attendance").select(*ATTENDANCE_COLUMNS)
