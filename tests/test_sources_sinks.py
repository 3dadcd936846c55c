import datetime as dt
import os

from pyspark.sql import functions as F

from opsight.functions.render import DATE_TOSTRING_LAYOUT, format_event_time, pair_line
from opsight.operators.filters import mask_unmatched
from opsight.sinks.batch import append_table, export_records, write_text
from opsight.sources.batch import dated_globs, read_dated_files, read_json
from tests.conftest import rows


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_dated_files_cross_a_month_boundary(spark, scratch):
    write(f"{scratch}/2024/03/gate-2024-03-31-0.csv", "1,R,g,10,2024-03-31 09:00:00.000,in\n")
    write(f"{scratch}/2024/04/gate-2024-04-01-0.csv", "2,R,g,10,2024-03-31 17:00:00.000,out\n")
    write(f"{scratch}/2024/04/gate-2024-04-02-0.csv", "3,R,g,10,2024-04-02 09:00:00.000,in\n")
    assert dated_globs("/r", "gate", dt.date(2024, 4, 1)) == ["/r/2024/03/gate-2024-03-31*", "/r/2024/04/gate-2024-04-01*"]
    got = read_dated_files(spark, scratch, "gate", dt.date(2024, 4, 1))
    assert sorted(r["value"][0] for r in got.collect()) == ["1", "2"]
    # a day without files contributes nothing instead of failing
    assert read_dated_files(spark, scratch, "gate", dt.date(2024, 5, 1)).count() == 0


def test_text_and_record_exports_round_trip(spark, scratch):
    df = spark.createDataFrame([("é,ü", 2), ("b", None)], "word string, n long")
    write_text(df, f"{scratch}/counts", pair_line("word", "n"))
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/counts").collect()) == ["(b,null)", "(é,ü,2)"]
    export_records(df, ["word", "n"], f"{scratch}/records")
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/records").collect()) == ["b,", "é,ü,2"]


def test_append_table_matches_columns_by_position(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_att LOCATION '{scratch}/test_att.db'")
    df = spark.createDataFrame([(dt.date(2024, 3, 1), 7, 1.0)], "entrydate date, empid long, duration double")
    append_table(spark, df, "test_att.daily", partition_by="entrydate")
    append_table(spark, df.select("duration", "empid", "entrydate"), "test_att.daily")
    assert rows(spark.table("test_att.daily"), "entrydate", "empid", "duration") == [(dt.date(2024, 3, 1), 7, 1.0)] * 2


def test_json_reader_infers_nested_schema(spark, scratch):
    write(f"{scratch}/p.json", '{"lang":"en","text":"a","entities":{"hashtags":[{"text":"x"}]}}\n')
    df = read_json(spark, f"{scratch}/p.json")
    assert df.select(F.col("entities.hashtags").getField("text")).first()[0] == ["x"]


def test_mask_and_time_layouts(spark):
    df = spark.createDataFrame([("an Info line",), ("other",)], "line string")
    assert [r[0] for r in df.select(mask_unmatched("line")).collect()] == ["an Info line", None]
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 7, 33, 14, 569000),)], "t timestamp")
    assert ts.select(format_event_time("t")).first()[0] == "2024-03-01 07:33:14.569"
    assert ts.select(format_event_time("t", DATE_TOSTRING_LAYOUT)).first()[0] == "Fri Mar 01 07:33:14 UTC 2024"


def test_socket_and_post_streams_build_without_running(spark, sf001):
    from opsight.sources.streams import stream_socket
    from opsight.streaming.posts import post_stream

    lines = stream_socket(spark, "localhost", 9)  # the plan only; no query starts, no port opens
    assert lines.isStreaming and lines.columns == ["value"]
    posts = post_stream(spark, os.path.join(sf001, "post_lines.parquet"), ["delay", "Gate"])
    assert posts.isStreaming and {"line_id", "text", "lang"} <= set(posts.columns)
