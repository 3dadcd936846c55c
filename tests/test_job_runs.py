"""The run_* forms perform their writes and reports on small inputs."""

import json

from opsight.plans import flights as FL
from opsight.plans import posts as P
from opsight.plans import sentiment as SE
from opsight.plans import survey as S
from opsight.plans import words as W
from tests.conftest import rows
from tests.test_survey_flights import FLIGHT_HEADER, SURVEY_HEADER, flight_line, lines_df, survey_line


def test_word_count_export(spark, scratch):
    df = spark.createDataFrame([(0, "f", "a b a"), (1, "f", "")], "line_id long, file_name string, line string")
    W.run_word_count(df, f"{scratch}/wc")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/wc").collect()) == ["(,1)", "(a,2)", "(b,1)"]


def test_survey_jobs(spark, scratch):
    parsed = S.parse_survey(lines_df(spark, [SURVEY_HEADER, survey_line(golfing="4"), survey_line(golfing="9"), survey_line(age="40")]))
    shown = []
    best = S.run_cohort_top(parsed, f"{scratch}/cohort", show=shown.append)
    assert [r["golfing"] for r in shown] == [9, 4] and best.count() == 2
    assert spark.read.parquet(f"{scratch}/cohort").count() == 2
    S.run_survey_sql(spark, parsed, "SELECT count(*) AS n FROM record_table", f"{scratch}/sql")
    assert spark.read.parquet(f"{scratch}/sql").first()["n"] == 3


def test_flight_report(spark):
    lines = [FLIGHT_HEADER] + [flight_line(str(i % 12)) for i in range(30)]
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "line_no long, file_name string, line string")
    shown = []
    FL.run_delay_totals(FL.clean_records(df), show=shown.append)
    assert shown[0] == "distinct flight numbers: 12" and len(shown) == 11


def test_post_exports(spark, scratch):
    # Invented feed lines for the test.
    items = [
        json.dumps({"id": 1, "lang": "en", "text": "Great delay, great crew."}),
        json.dumps({"id": 2, "lang": "en", "text": "bad delay"}),
        json.dumps({"id": 3, "lang": "fr", "text": "delay"}),
    ]
    feed = spark.createDataFrame([(i, None, j) for i, j in enumerate(items)], "line_id long, received_at timestamp, json string")
    posts = P.parse_posts(feed)
    shown = []
    P.run_post_search(spark, posts, f"{scratch}/search", "delay", show=shown.append)
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/search").collect()) == ["[Great delay, great crew.]", "[bad delay]"]
    lex = spark.createDataFrame([("great", 3.0), ("bad", -3.0)], "word string, weight double")
    SE.run_post_sentiment(posts, lex, f"{scratch}/scores", show=shown.append)
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/scores").collect()) == ["Great delay, great crew.,4", "bad delay,0"]
    labelled = SE.run_keyword_sentiment(posts, lex, f"{scratch}/kw", "DELAY", show=shown.append)
    assert rows(labelled, "line_id", "polarity") == [(0, "positive"), (1, "negative")]


def test_post_search_report_counts(spark, scratch):
    # Invented feed lines for the test.
    items = [json.dumps({"id": 1, "lang": "en", "text": "a delay"}), json.dumps({"id": 2, "lang": "EN", "text": "delay"}), "junk"]
    feed = spark.createDataFrame([(i, None, j) for i, j in enumerate(items)], "line_id long, received_at timestamp, json string")
    shown = []
    P.run_post_search(spark, P.parse_posts(feed), f"{scratch}/s", "delay", show=shown.append)
    assert shown[0].asDict() == {"total": 3, "english": 1, "matching": 1}
    assert {r["lang"]: r["texts"] for r in shown[1:]} == {"en": 1, "EN": 1, None: 0}
