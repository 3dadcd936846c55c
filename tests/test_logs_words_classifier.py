import datetime as dt
import gzip
import os
import random
from collections import Counter


from opsight.plans import classifier as C
from opsight.plans import logs as L
from opsight.plans import words as W
from tests.conftest import rows

T0 = dt.datetime(2024, 3, 10, 0, 0, 0)


def log_df(spark, lines, received=None):
    data = [(i, received or T0, "app-node1-h0.log", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "line_id long, received_at timestamp, file_name string, line string")


def test_log_search_bounds_and_levels(spark):
    lines = [
        "2024-03-05 00:00:00\tERROR\tdisk timeout",  # on the start bound: dropped
        "2024-03-05 00:00:01\tERROR\tdisk timeout",
        "2024-03-19 23:59:59\tDEBUG\tretry after timeout error",  # DEBUG mentioning error matches
        "2024-03-20 00:00:00\tERROR\ttimeout",  # on the end bound: dropped
        "2024-03-10 10:00:00\terror\tZeitüberschreitung timeout ✓",
        "2024-03-10 10:00:00\tINFO\tfine",
        "2024-04-31 10:00:00\tERROR\ttimeout",  # not a date
        "2024-03-10 10:00:00 ERROR timeout",  # no tabs
        "",
    ]
    df = log_df(spark, lines)
    assert rows(L.search(df), "line_id") == [(1,), (2,), (4,)]
    assert rows(L.search(df, keyword=""), "line_id") == [(1,), (2,), (4,)]
    assert rows(L.search_rejects(df), "line_id") == [(6,), (7,)]
    assert rows(L.tail(df, "INFO"), "line_id") == [(5,)]


def test_level_counts_and_patterns(spark):
    lines = [
        "2024-03-09 23:59:10\tERROR\tjob 12 failed | trace 99",
        "2024-03-09 23:59:50\terror\tjob 7 failed",
        "2024-03-09 22:00:00\tINFO\ttoo old",
        "2024-03-10 00:06:00\tINFO\ttoo far ahead",
        "2024-03-09 23:59:59\t Info \tok",
        "2024-03-09 23:59:59\tINFO",
    ]
    df = log_df(spark, lines)
    got = rows(L.level_counts_per_minute(df))
    assert got == [(dt.datetime(2024, 3, 9, 23, 59), "ERROR", 2), (dt.datetime(2024, 3, 9, 23, 59), "INFO", 1)]
    top = L.top_error_patterns(df).collect()
    assert [(r["rank"], r["pattern"], r["lines"]) for r in top] == [(1, "job # failed", 2)]


def text_df(spark, lines):
    return spark.createDataFrame([(i, "f.txt.gz", l) for i, l in enumerate(lines)], "line_id long, file_name string, line string")


def test_word_count_and_top(spark):
    df = text_df(spark, ["a  b", " a  ", "", "  ", "A a a,", "a\tb"])
    counts = dict(rows(W.word_counts(df)))
    assert counts == {"a": 3, "": 3, "b": 1, "A": 1, "a,": 1, "a\tb": 1}
    top = [(r["rank"], r["word"], r["count"]) for r in W.top_words(W.word_counts(df), 3).collect()]
    assert top == [(1, "a", 3), (2, "A", 1), (3, "a\tb", 1)]


def test_word_sketches_against_brute_force(spark):
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(vocab))]
    lines = [" ".join(rnd.choices(vocab, weights, k=rnd.randint(1, 12))) for _ in range(6000)]
    lines += ["", "   ", "hot hot hot"] * 50
    df = text_df(spark, lines)
    exact = Counter(tok for line in lines for tok in line.rstrip(" ").split(" ") if tok and line.rstrip(" "))
    total = sum(exact.values())
    approx = W.distinct_words_approx(df).first()["words"]
    assert abs(approx - len(exact)) <= 0.02 * len(exact)
    hh = {r["word"]: r["approx_count"] for r in W.heavy_hitters(df).collect()}
    for word, n in exact.items():
        if n >= 0.01 * total:
            assert word in hh
        if n < 0.009 * total:
            assert word not in hh
    for word, est in hh.items():
        assert abs(est - exact[word]) <= 0.001 * total


def test_count_lines_reads_gzip(spark, scratch):
    path = os.path.join(scratch, "part-0.txt.gz")
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("one\n\ntwo two\nthree\n")
    assert W.count_lines(spark, path).first()["lines"] == 4


def samples_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "sample_id long, line string")


def test_vocabulary_counts_occurrences(spark):
    df = C.parse_samples(samples_df(spark, ["1 good good", "0 bad Good", "2 once", "neutral", "1  bad\tgood "]))
    assert dict(rows(C.vocabulary(df))) == {"good": 3, "bad": 2}


def test_classifier_learns_and_round_trips(spark, scratch):
    rnd = random.Random(3)
    pos = ["great", "love", "fine", "happy"]
    neg = ["awful", "hate", "broken", "sad"]
    noise = ["the", "a", "train", "day"]
    lines = []
    for i in range(400):
        cat = rnd.choice(["0", "1", "neutral"])
        bag = pos if cat == "1" else neg if cat == "0" else noise
        lines.append(f"{cat} " + " ".join(rnd.choices(bag + noise, k=6)))
    parsed = C.parse_samples(samples_df(spark, lines))
    acc = C.holdout_accuracy(parsed).first()
    assert acc["evaluated"] == 80 and acc["accuracy"] >= 0.9
    model = C.train(parsed)
    docs = spark.createDataFrame([(1, "love great day"), (2, "hate broken"), (3, "unknown words only")], "line_id long, text string")
    before = rows(C.label(model, docs), "line_id", "label")
    assert before[0] == (1, 1) and before[1] == (2, 0)
    C.save(model, f"{scratch}/model")
    after = rows(C.label(C.load(f"{scratch}/model"), docs), "line_id", "label")
    assert before == after


def test_classify_jobs_write_exports(spark, scratch):
    lines = [f"{'1' if i % 2 else '0'} " + ("good fine" if i % 2 else "bad awful") for i in range(40)]
    model = C.train(C.parse_samples(samples_df(spark, lines)))
    docs = spark.createDataFrame(
        [(1, None, '{"lang":"en","text":"good day"}'), (2, None, '{"lang":"EN","text":"so, awful day"}'), (3, None, '{"lang":"de","text":"good"}')],
        "line_id long, received_at timestamp, json string",
    )
    from opsight.plans.posts import parse_posts

    posts = parse_posts(docs)
    labelled = C.run_classify(model, posts, f"{scratch}/labels")
    assert rows(labelled, "line_id", "label") == [(1, 1), (2, 0)]
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/labels").collect()) == ["good day,1", "so, awful day,0"]
    C.run_classify_report(model, posts, f"{scratch}/texts")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/texts").collect()) == ["good day", "so, awful day"]
