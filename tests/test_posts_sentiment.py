import datetime as dt
import json


from opsight.plans import posts as P
from opsight.plans import sentiment as SE
from tests.conftest import rows

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def post(i, text, lang="en", created="2024-03-01T11:59:00Z", tags=None, user=7):
    # Invented feed record for the test.
    obj = {"id": 1000 + i, "created_at": created, "lang": lang, "text": text, "user": {"id": user}}
    if tags is not None:
        obj["entities"] = {"hashtags": [{"text": t} for t in tags]}
    return json.dumps(obj)


def feed(spark, items):
    data = [(i, T0 + dt.timedelta(seconds=i), j) for i, j in enumerate(items)]
    return spark.createDataFrame(data, "line_id long, received_at timestamp, json string")


def test_parse_and_quarantine(spark):
    lines = [
        post(0, "flight delay today"),
        '{"id":1700,"created_at":"',  # truncated
        "<html>rate limited</html>",
        '{"id":"17","lang":"en","text":"string id"}',
        '{"lang":"en","text":"no id"}',
        '{"id":5} trailing',
        post(6, None),
        post(0, "flight delay today"),  # repeated delivery
    ]
    parsed = P.parse_posts(feed(spark, lines))
    got = {r["line_id"]: (r["is_object"], r["is_post"]) for r in parsed.collect()}
    assert got == {
        0: (True, True), 1: (False, False), 2: (False, False), 3: (True, False),
        4: (True, False), 5: (False, False), 6: (True, True), 7: (True, True),
    }
    assert rows(P.malformed(parsed), "line_id") == [(1,), (2,), (3,), (4,), (5,)]
    firsts = P.first_deliveries(P.typed_posts(parsed)).collect()
    assert sorted((r["post_id"], r["line_id"]) for r in firsts) == [(1000, 0), (1006, 6)]
    assert {r["post_id"]: r["user_id"] for r in firsts} == {1000: 7, 1006: 7}
    # the string-id object still counts as an English object for search
    funnel = P.search_funnel(parsed, "id").first()
    assert (funnel["total"], funnel["english"], funnel["matching"]) == (8, 5, 2)


def test_search_is_case_sensitive_and_by_lang_counts(spark):
    lines = [post(0, "a delay"), post(1, "a Delay"), post(2, "a delay", lang="EN"), post(3, None, lang="de"), "junk"]
    parsed = P.parse_posts(feed(spark, lines))
    assert rows(P.search_matches(parsed, "delay"), "line_id") == [(0,)]
    assert dict(rows(P.texts_by_lang(parsed))) == {None: 0, "EN": 1, "de": 0, "en": 2}


def test_hashtags_and_lateness(spark):
    lines = [
        post(0, "go #a #a #A #a, # x#y", tags=["a", "a", "A"]),
        post(1, "#b", created="2024-03-01T10:00:00Z", tags=[]),  # two hours before arrival
        post(2, "#b", created="2024-03-01T12:06:00Z"),  # six minutes after arrival
        post(3, "#c", created="bad"),
        post(4, "#d", lang="fr", tags=["D", "d"]),
    ]
    parsed = P.parse_posts(feed(spark, lines))
    counts = dict(rows(P.text_hashtag_counts(parsed)))
    assert counts == {"a": 2, "A": 1, "a,": 1, "": 1, "b": 2, "c": 1}
    late = rows(P.outside_lateness(parsed), "line_id")
    assert late == [(1,), (2,), (3,)]
    daily = rows(P.daily_hashtag_posts(P.first_deliveries(P.typed_posts(parsed))))
    assert daily == [(dt.date(2024, 3, 1), "a", 1), (dt.date(2024, 3, 1), "d", 1)]


def lexicon(spark):
    return spark.createDataFrame([("good", 3.0), ("bad", -3.0), ("late", -1.0), ("fine", 1.0)], "word string, weight double")


def test_sentence_scores_and_longest(spark):
    lines = [
        post(0, "Good good! Bad."),  # longest is the first sentence: +6 -> 4
        post(1, "Late... fine"),  # equal lengths, first wins: -1 -> 1
        post(2, ""),
        post(3, None),
        post(4, "BAD bad. ok"),  # -6 -> 0
        post(5, "nothing here"),  # 0 -> 2
    ]
    parsed = P.parse_posts(feed(spark, lines))
    lex = lexicon(spark)
    scores = dict(rows(SE.post_scores(parsed, lex), "line_id", "score"))
    assert scores == {0: 4, 1: 1, 2: 0, 3: 0, 4: 0, 5: 2}
    longest = {r["line_id"]: (r["sentence"], r["length"]) for r in SE.longest_sentences(parsed).collect()}
    assert longest[1] == ("Late...", 7) and longest[2] == (None, 0) and longest[3] == (None, 0)
    labelled = SE.keyword_scores(SE.post_scores(parsed, lex), "BAD")
    assert rows(labelled, "line_id", "polarity") == [(0, "positive"), (4, "negative")]
    c = SE.polarity_counts(labelled).first()
    assert (c["positive"], c["negative"]) == (1, 1)
    empty = SE.polarity_counts(labelled.filter("false")).first()
    assert (empty["positive"], empty["negative"]) == (0, 0)


def test_scores_do_not_depend_on_the_lexicon_size(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "good good"), (4, "good bad bad")], "id long, text string")
    few = [("good", 2.0), ("bad", -2.0)]
    for more in ([], [(f"filler{i}", 9.0) for i in range(300)]):
        lexicon = spark.createDataFrame(few + more, "word string, weight double")
        got = {r.id: r.score for r in SE.score_texts(texts, "text", ["id"], lexicon).collect()}
        assert got == {1: 2, 2: 2, 3: 4, 4: 1}


def test_repeated_lexicon_words_add_up(spark):
    parsed = P.parse_posts(feed(spark, [post(0, "good"), post(1, "meh")]))
    lex = spark.createDataFrame([("good", 0.5), ("good", 0.5)], "word string, weight double")
    assert dict(rows(SE.post_scores(parsed, lex), "line_id", "score")) == {0: 3, 1: 2}
