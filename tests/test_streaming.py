"""Streams replayed over several files and micro-batches, stopped and restarted, equal the batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from opsight.plans import attendance as A
from opsight.plans import logs as L
from opsight.plans import posts as P
from opsight.sinks.streams import BATCH_COL, latest_by_key, read_batches
from opsight.sources.batch import read_table
from opsight.sources.streams import stream_parquet
from opsight.streaming import attendance as SA
from opsight.streaming import logs as SL
from opsight.streaming import posts as SP
from tests.conftest import rows


def land(df, folder, parts, first, last):
    """Append line-id ranges [first, last) of ``parts`` equal slices as separate files."""
    lo, hi = df.agg(F.min("line_id"), F.max("line_id")).first()
    step = (hi - lo) // parts + 1
    for k in range(first, last):
        df.filter((F.col("line_id") >= lo + k * step) & (F.col("line_id") < lo + (k + 1) * step)).coalesce(1).write.mode(
            "append"
        ).parquet(folder)


def replay(spark, table, scratch, start_job, parts=4):
    """Land half the files, run, land the rest, run again from the same checkpoint."""
    src = os.path.join(scratch, "landing")
    land(table, src, parts, 0, parts // 2)
    start_job(stream_parquet(spark, src, table.schema, max_files_per_trigger=1))
    land(table, src, parts, parts // 2, parts)
    start_job(stream_parquet(spark, src, table.schema, max_files_per_trigger=1))


def test_trending_stream_equals_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    changes, ck = f"{scratch}/changes", f"{scratch}/ck"
    replay(spark, lines, scratch, lambda s: SP.run_trending(s, changes, ck, trigger_seconds=None, show=None))
    assert read_batches(spark, changes).select(BATCH_COL).distinct().count() > 1
    streamed = rows(SP.current_counts(spark, changes))
    tags = SP.trend_tags(lines)
    batch = tags.groupBy(F.window("created_at", "60 seconds").start.alias("window_start"), "tag").agg(F.count(F.lit(1)).alias("count"))
    assert streamed == rows(batch)
    top = SP.top_tags(SP.current_counts(spark, changes)).collect()
    by_window = {}
    for r in top:
        by_window.setdefault(r["window_start"], []).append((r["rank"], r["count"]))
    for ranked in by_window.values():
        assert [rk for rk, _ in sorted(ranked)] == list(range(1, len(ranked) + 1)) and len(ranked) <= 20
        counts = [c for _, c in sorted(ranked)]
        assert counts == sorted(counts, reverse=True)


def test_trending_sketches_within_bounds(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    changes, ck = f"{scratch}/changes", f"{scratch}/ck"
    replay(spark, lines, scratch, lambda s: SP.run_trending_sketch(s, changes, ck, trigger_seconds=None))
    sketch = {r["window_start"]: r for r in latest_by_key(read_batches(spark, changes), ["window_start"]).collect()}
    exact = {}
    for r in SP.trend_tags(lines).groupBy(F.window("created_at", "60 seconds").start.alias("w"), "tag").count().collect():
        exact.setdefault(r["w"], {})[r["tag"]] = r["count"]
    assert set(sketch) == set(exact)
    for w, counts in exact.items():
        total = sum(counts.values())
        assert abs(sketch[w]["tags"] - len(counts)) <= 0.05 * len(counts)
        est = {t["item"]: t["count"] for t in sketch[w]["top"]}
        kth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
        for tag, n in counts.items():
            if n > kth + 0.01 * total:
                assert tag in est
        for tag, c in est.items():
            assert abs(c - counts.get(tag, 0)) <= 0.01 * total


def test_attendance_stream_equals_backfill(spark, sf001, scratch):
    swipe_lines = read_table(spark, sf001, "swipe_lines")
    roster = read_table(spark, sf001, "roster_lines")
    table, ck = f"{scratch}/attendance", f"{scratch}/ck"
    replay(spark, swipe_lines, scratch, lambda s: SA.run_attendance_stream(spark, s, roster, table, ck, trigger_seconds=None))
    got = rows(A.read_attendance(spark, table))
    want = rows(A.attendance(A.swipe_rows(swipe_lines), A.eligible_employees(roster)))
    assert got == want
    assert A.read_attendance(spark, table).groupBy("entrydate", "empid").count().filter("count > 1").count() == 0
    with open(os.path.join(ck, "offsets", "0"), encoding="utf-8") as fh:
        assert "RocksDBStateStoreProvider" in fh.read()  # the state store the checkpoint was started with


def test_post_ingest_stream_keeps_first_delivery(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    table, quarantine, ck = f"{scratch}/posts", f"{scratch}/quarantine", f"{scratch}/ck"
    replay(spark, lines, scratch, lambda s: SP.run_post_ingest(s, table, quarantine, ck, trigger_seconds=None))
    got = spark.read.parquet(table)
    assert got.count() == got.select("post_id").distinct().count()
    want = P.first_deliveries(P.typed_posts(P.parse_posts(lines)))
    assert rows(got, "post_id", "line_id", "text") == rows(want, "post_id", "line_id", "text")
    assert rows(read_batches(spark, quarantine), "line_id") == rows(P.malformed(P.parse_posts(lines)), "line_id")


def test_post_ingest_caches_and_ranks_each_batch_once(spark, scratch, monkeypatch):
    """Lines made up for the test: bad lines alone, then posts sent twice or with empty fields, then an earlier delivery."""
    at = lambda minute: dt.datetime(2024, 3, 1, 12, minute)
    batches = [
        [(1, at(1), "no post"), (2, None, None), (3, at(1), '{"id":"x"}')],
        [(4, at(5), '{"id":7,"text":"late"}'), (5, at(5), '{"id":7,"text":"later"}'), (6, None, '{"id":8}'), (7, at(5), '{"id":-9,"lang":null}'), (8, at(5), "{")],
        [(9, at(2), '{"id":7,"text":"first"}'), (10, at(6), '{"id":8,"text":"a"}'), (11, at(6), '{"id":10}'), (11, at(6), '{"id":10}')],
    ]
    cached, ranked = [], []
    persist, rank = DataFrame.persist, SP.first_deliveries
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: cached.append(df) or persist(df, *level))
    monkeypatch.setattr(SP, "first_deliveries", lambda df: ranked.append(df) or rank(df))
    schema = "line_id long, received_at timestamp, json string"
    for lines in batches:
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        SP.run_post_ingest(stream_parquet(spark, f"{scratch}/landing", schema), f"{scratch}/posts", f"{scratch}/bad", f"{scratch}/ck", trigger_seconds=None)
    assert (len(cached), len(ranked)) == (3, 3)
    got = read_batches(spark, f"{scratch}/posts", SP.POSTS_SCHEMA)
    assert rows(got, "post_id", "line_id", "text") == [(-9, 7, None), (7, 9, "first"), (8, 6, None), (10, 11, None)]
    bad = read_batches(spark, f"{scratch}/bad")
    assert rows(bad, "line_id", "received_at", "json") == [(1, at(1), "no post"), (2, None, None), (3, at(1), '{"id":"x"}'), (8, at(5), "{")]


def test_log_search_stream_equals_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "log_lines")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    replay(spark, lines, scratch, lambda s: SL.run_log_search(s, out, ck, trigger_seconds=None))
    want = rows(L.search(lines), "line_id", "line")
    assert rows(read_batches(spark, f"{out}/matches"), "line_id", "line") == want
    text = sorted(r[0] for r in spark.read.text(f"{out}/text").collect())
    assert text == sorted(line for _, line in want)
    counts = read_batches(spark, f"{out}/batch_counts")
    assert counts.agg(F.sum("matched")).first()[0] == len(want)
    assert counts.agg(F.sum("rejected")).first()[0] == L.search_rejects(lines).count()


def test_level_counts_stream_equals_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "log_lines")
    changes, ck = f"{scratch}/changes", f"{scratch}/ck"
    replay(spark, lines, scratch, lambda s: SL.run_level_counts(s, changes, ck, trigger_seconds=None))
    got = rows(latest_by_key(read_batches(spark, changes), ["window_start", "level"]))
    assert got == rows(L.level_counts_per_minute(lines))


def test_hashtag_ingest_table_exactly_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_social LOCATION '{scratch}/test_social.db'")
    table = "test_social.hashtag_rows"
    ck = f"{scratch}/ck"
    replay(spark, lines, scratch, lambda s: SP.run_hashtag_ingest(spark, s, table, ck, trigger_seconds=None))
    got = spark.table(table)
    parsed = P.parse_posts(lines)
    want = parsed.filter(P.english()).select("line_id", F.posexplode(P.entity_hashtags()).alias("tag_pos", "hashtag"))
    assert rows(got, "line_id", "tag_pos", "hashtag") == rows(want, "line_id", "tag_pos", "hashtag")


def test_upsert_is_idempotent_and_reuses_committed_staging(spark, scratch):
    from opsight.sinks.streams import upsert_partitions

    table = f"{scratch}/t"
    first = spark.createDataFrame([(dt.date(2024, 3, 1), 1, 1.0), (dt.date(2024, 3, 2), 1, 2.0)], "d date, k long, v double")
    upsert_partitions(spark, first, table, ["d", "k"], "d", f"{scratch}/stage/0")
    change = spark.createDataFrame([(dt.date(2024, 3, 2), 1, 5.0), (dt.date(2024, 3, 2), 2, 6.0)], "d date, k long, v double")
    upsert_partitions(spark, change, table, ["d", "k"], "d", f"{scratch}/stage/1")
    upsert_partitions(spark, change, table, ["d", "k"], "d", f"{scratch}/stage/1")  # a retried batch
    want = [(dt.date(2024, 3, 1), 1, 1.0), (dt.date(2024, 3, 2), 1, 5.0), (dt.date(2024, 3, 2), 2, 6.0)]
    assert rows(spark.read.parquet(table), "d", "k", "v") == want


def test_state_partitions_are_scoped_to_the_query(spark, sf001, scratch):
    lines = read_table(spark, sf001, "log_lines")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    changes, ck = f"{scratch}/changes", f"{scratch}/ck"
    src = os.path.join(scratch, "landing")
    land(lines, src, 2, 0, 2)
    SL.run_level_counts(stream_parquet(spark, src, lines.schema), changes, ck, trigger_seconds=None, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state_parts = [d for d in os.listdir(os.path.join(ck, "state", "0")) if d.isdigit()]
    assert sorted(state_parts) == ["0", "1", "2"]
    assert rows(latest_by_key(read_batches(spark, changes), ["window_start", "level"])) == rows(L.level_counts_per_minute(lines))


def test_trending_prints_top_rows_and_distinct_counts(spark, data_root, scratch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "post_lines")
    shown = []
    changes, ck = f"{scratch}/changes", f"{scratch}/ck"
    SP.run_trending(stream_parquet(spark, os.path.join(data_root, "sf0.001", "post_lines.parquet"), lines.schema), changes, ck,
                    trigger_seconds=None, show=lambda report: shown.extend(report.collect()))
    tops = sorted((r["window_start"], r["rank"], r["count"]) for r in shown if "rank" in r.asDict())
    want = sorted((r["window_start"], r["rank"], r["count"]) for r in SP.top_tags(SP.current_counts(spark, changes)).collect())
    assert tops == want
    distinct = {r["window_start"]: r["tags"] for r in shown if "tags" in r.asDict()}
    assert distinct == {r["window_start"]: r["c"] for r in SP.current_counts(spark, changes).groupBy("window_start").agg(F.count("*").alias("c")).collect()}


def test_empty_outputs_read_as_empty_tables(spark, scratch):
    from opsight.sinks.streams import read_batches as rb
    from opsight.streaming.logs import LINES_SCHEMA

    df = rb(spark, f"{scratch}/never_written", LINES_SCHEMA)
    assert df.count() == 0 and df.columns == ["line_id", "line", "batch_id"]


def test_compacted_log_reads_like_the_full_log(spark, scratch):
    from opsight.sinks.streams import compact, read_current, write_batch

    log, base = f"{scratch}/log", f"{scratch}/base"
    schema = "k string, v long, batch_id bigint"
    for batch, data in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)]]):
        write_batch(spark.createDataFrame(data, "k string, v long"), log, batch)
        if batch == 1:
            assert compact(spark, log, ["k"], base, schema) == 1
    assert rows(read_current(spark, log, ["k"], base, schema)) == [("a", 2), ("b", 7), ("c", 5)]
    assert compact(spark, log, ["k"], base, schema) == 3
    assert rows(read_current(spark, log, ["k"], base, schema)) == rows(latest_by_key(read_batches(spark, log), ["k"]))


def test_new_checkpoint_on_old_outputs_loses_and_doubles_nothing(spark, sf001, scratch):
    """The second run reads the same lines in other batches; the order of delivery is reversed for posts."""
    posts, logs, swipes = (read_table(spark, sf001, t) for t in ("post_lines", "log_lines", "swipe_lines"))
    roster = read_table(spark, sf001, "roster_lines")
    land(posts, f"{scratch}/posts_a", 2, 1, 2)  # later deliveries come first
    land(posts, f"{scratch}/posts_b", 3, 0, 3)
    land(logs, f"{scratch}/logs_a", 2, 0, 2)
    land(logs, f"{scratch}/logs_b", 3, 0, 3)
    land(swipes, f"{scratch}/swipes_a", 2, 0, 1)
    land(swipes, f"{scratch}/swipes_b", 3, 0, 3)
    os.makedirs(f"{scratch}/attendance")  # as an interrupted first batch leaves it
    for run in "ab":
        source = lambda name, like: stream_parquet(spark, f"{scratch}/{name}_{run}", like.schema, max_files_per_trigger=1)
        SP.run_post_ingest(source("posts", posts), f"{scratch}/posts", f"{scratch}/bad", f"{scratch}/ck_posts_{run}", trigger_seconds=None)
        SL.run_log_search(source("logs", logs), f"{scratch}/search", f"{scratch}/ck_logs_{run}", trigger_seconds=None)
        SA.run_attendance_stream(spark, source("swipes", swipes), roster, f"{scratch}/attendance", f"{scratch}/ck_swipes_{run}", trigger_seconds=None)
    parsed = P.parse_posts(posts)
    assert rows(spark.read.parquet(f"{scratch}/posts"), "post_id", "line_id") == rows(P.first_deliveries(P.typed_posts(parsed)), "post_id", "line_id")
    assert rows(read_batches(spark, f"{scratch}/bad"), "line_id") == rows(P.malformed(parsed), "line_id")
    found = L.search(logs)
    assert rows(read_batches(spark, f"{scratch}/search/matches"), "line_id") == rows(found, "line_id")
    assert spark.read.text(f"{scratch}/search/text").count() == found.count()
    want = A.attendance(A.swipe_rows(swipes), A.eligible_employees(roster))
    assert rows(A.read_attendance(spark, f"{scratch}/attendance")) == rows(want.select(*A.ATTENDANCE_COLUMNS))


def test_sliding_trends_sum_ten_minutes(spark, sf001, scratch):
    lines, shown = read_table(spark, sf001, "post_lines"), []
    land(lines, f"{scratch}/landing", 2, 0, 2)
    source = stream_parquet(spark, f"{scratch}/landing", lines.schema)
    SP.run_trending(source, f"{scratch}/changes", f"{scratch}/ck", minutes=10, trigger_seconds=None, show=lambda report: shown.extend(report.collect()))
    slide = F.window("created_at", "10 minutes", "1 minute").getField("start").alias("window_start")
    want = rows(SP.top_tags(SP.trend_tags(lines).groupBy(slide, "tag").agg(F.count("*").alias("count"))), "window_start", "rank", "tag", "count")
    assert rows(SP.top_tags(SP.sliding_counts(SP.current_counts(spark, f"{scratch}/changes"), 10)), "window_start", "rank", "tag", "count") == want
    assert sorted(tuple(r) for r in shown if "rank" in r.asDict()) == sorted(tuple(r) for r in want)


def test_only_single_json_objects_are_posts(spark):
    """Lines made up for the test; the last two are posts."""
    lines = ['{"id":1}{"id":2}', '{"id":1} x }', "{'id': 1}", '{"id":1},{"id":2}', '[{"id":1}]', '{"id":1} ] }', '{"id":1}}', '{"id":1},"b":{}', '{"id":1}', ' {"id":2, "entities": {"hashtags": [{"text": "a"}]}} ']
    posts = P.parse_posts(spark.createDataFrame([(x,) for x in lines], "json string"))
    assert [r["is_post"] for r in posts.collect()] == [False] * 8 + [True] * 2
