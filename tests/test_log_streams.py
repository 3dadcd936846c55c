"""Log files loaded into tables and errors grouped into incidents, on lines made up for the tests."""

import datetime as dt
import os
import random

import pytest

from opsight.plans import logs as L
from opsight.sinks.streams import last_batch, write_batch
from opsight.sources.streams import stream_files, stream_parquet
from opsight.streaming import logs as S
from pyspark.sql import functions as F

START = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "line_id long, received_at timestamp, file_name string, line string"


# --------------------------------------------------------------------------- log files

FILES = {
    "web-1-h0.log": ["2024-03-01 00:00:01\t error \tdisk\tfull | at a |  | at b ", "", "2024-02-30 00:00:00\tINFO\tno such day", "2024-03-02 00:00:00\tINFO\t"],
    "plain": ["2024-03-01 00:00:01\tINFO\tx", "2024-03-01 00:00:01\tINFO\tx", "2024-03-01 00:00:01 INFO spaces", "2024-03-01 00:00:01\tINFO"],
    "a b+c%-1.log": ["2024-03-01 00:00:02\tDebug\tä | "],
}
LOADED = [
    ("a b+c%", "02", "DEBUG", "ä", []), ("plain", "01", "INFO", "x", []), ("plain", "01", "INFO", "x", []),
    ("web-1", "00", "INFO", "", []), ("web-1", "01", "ERROR", "disk\tfull", ["at a", "at b"]),
]
UNREADABLE = sorted(["", "2024-02-30 00:00:00\tINFO\tno such day", "2024-03-01 00:00:01 INFO spaces", "2024-03-01 00:00:01\tINFO"])


def _load(spark, folder, out, checkpoint):
    named = stream_files(spark, folder, max_files_per_trigger=1).withColumn("file_name", F.substring_index("file_path", "/", -1))
    S.run_log_ingest(named, out, checkpoint, trigger_seconds=None)
    rows = S.read_log_table(spark, out).select("node", F.date_format("logged_at", "ss"), "level", "message", "frames").collect()
    return sorted(map(tuple, rows)), sorted(r.line for r in S.read_quarantine(spark, out).collect())


def _write(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("".join(line + "\n" for line in FILES[name]))


def test_every_line_of_a_folder_is_loaded_or_set_aside(spark, scratch):
    folder, out = f"{scratch}/logs", f"{scratch}/out"
    _write(folder, list(FILES)[:2])
    _load(spark, folder, out, f"{scratch}/ck")
    _write(folder, list(FILES)[2:])  # a new file after a stop
    assert _load(spark, folder, out, f"{scratch}/ck") == (LOADED, UNREADABLE)
    assert sorted(d for d in os.listdir(f"{out}/log") if d.startswith("day")) == ["day=2024-03-01", "day=2024-03-02"]
    # A new checkpoint reads all files again but stores none twice, nor what an unfinished batch has left.
    left = spark.createDataFrame([("half", START, "INFO", "written", [], START.date())], S.LOG_SCHEMA.removesuffix(", batch_id bigint"))
    write_batch(left, f"{out}/log", last_batch(spark, f"{out}/files") + 1, partition_by=["day"])
    assert _load(spark, folder, out, f"{scratch}/ck2") == (LOADED, UNREADABLE)


# --------------------------------------------------------------------------- incidents


def _lines(spark, errors, level="ERROR"):
    """errors: (node, seconds after START); a line arrives half an hour late at most."""
    rows = [(i, START + dt.timedelta(seconds=s + i % 1800), f"{node}-h1.log", f"{START + dt.timedelta(seconds=s):%Y-%m-%d %H:%M:%S}\t{level}\tcode {s % 3} {'x' * (s % 2)}") for i, (node, s) in enumerate(errors)]
    return spark.createDataFrame(rows, SCHEMA)


def _plain(errors):
    found = {}
    for node, s in sorted(errors):
        own = found.setdefault(node, [])
        if own and s - own[-1][1] <= 1800:
            own[-1][1:] = [s, own[-1][2] + 1, own[-1][3] | {f"code # {'x' * (s % 2)}".strip()}]
        else:
            own.append([s, s, 1, {f"code # {'x' * (s % 2)}".strip()}])
    return sorted((node, a, b, n, sorted(p)) for node, own in found.items() for a, b, n, p in own)


def _got(incidents):
    at = lambda t: int((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds())
    return sorted((r.node, at(r.started_at), at(r.ended_at), r.lines, r.patterns) for r in incidents.collect())


@pytest.fixture(scope="module")
def errors():
    draw = random.Random(8)
    exact = [("edge", 0), ("edge", 1800), ("edge", 3601), ("edge", 3601)]  # 30 minutes join, a second more does not
    return exact + [(draw.choice(["web-1", "web-2", "db"]), draw.randint(0, 3 * 86_400)) for _ in range(220)]


@pytest.mark.parametrize("seed", [1, 2])
def test_incidents_do_not_depend_on_arrival_or_restarts(spark, scratch, errors, seed):
    lines, landing, out = _lines(spark, errors), f"{scratch}/landing", f"{scratch}/out"
    shuffled = lines.withColumn("_part", F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(5)))
    source = lambda: stream_parquet(spark, landing, lines.schema, max_files_per_trigger=1)
    for part in range(5):  # parts come in any order of time
        shuffled.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)
        if part in (1, 2, 4):
            S.run_log_incidents(source(), out, f"{scratch}/ck", trigger_seconds=None)
    assert _got(S.current_incidents(spark, out)) == _plain(errors)
    S.run_log_incidents(source(), out, f"{scratch}/ck2", trigger_seconds=None)  # a new checkpoint counts nothing twice
    assert _got(S.current_incidents(spark, out)) == _plain(errors)


def test_lines_stored_before_a_stop_are_merged_at_the_next_start(spark, scratch, errors):
    lines, out = _lines(spark, errors), f"{scratch}/out"
    write_batch(L.error_lines(lines), f"{out}/lines", 0)
    lines.limit(0).write.parquet(f"{scratch}/landing")
    S.run_log_incidents(stream_parquet(spark, f"{scratch}/landing", lines.schema), out, f"{scratch}/ck", trigger_seconds=None)
    assert _got(S.current_incidents(spark, out)) == _plain(errors)


def test_other_levels_and_late_lines_do_not_count(spark):
    late = _lines(spark, [("web-1", 0)]).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 61 MINUTES"))
    assert L.error_lines(late.unionByName(_lines(spark, [("web-1", 0)], "INFO"))).count() == 0
