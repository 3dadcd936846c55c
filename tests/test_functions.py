import datetime as dt

from pyspark.sql import functions as F

from opsight.functions.parsing import (
    date_in_name,
    iso_utc_ts,
    java_trim,
    lenient_long,
    minutes_between,
    strict_long,
    strict_millis_ts,
    strict_seconds_ts,
)
from opsight.functions.render import to_delimited
from opsight.functions.text import hashtags_in_text, letter_words, longest, sentences, space_tokens


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_strict_long(spark):
    assert one(spark, strict_long, "42") == 42
    assert one(spark, strict_long, "-7") == -7
    assert one(spark, strict_long, "+7") == 7
    for bad in [" 7", "7 ", "1.5", "", "NA", "99999999999999999999", "٣"]:
        assert one(spark, strict_long, bad) is None, bad


def test_lenient_long_trims_control_characters(spark):
    assert one(spark, lenient_long, " \t12 ") == 12
    assert one(spark, lenient_long, "n/a") is None


def test_java_trim(spark):
    assert one(spark, java_trim, "\x01 a b \n") == "a b"


def test_strict_millis_timestamp(spark):
    assert one(spark, strict_millis_ts, "2024-03-01 07:33:14.569") == dt.datetime(2024, 3, 1, 7, 33, 14, 569000)
    for bad in [
        "2024-02-30 10:00:00.000",
        "2024-3-01 10:00:00.000",
        "2024-03-01T10:00:00.000",
        "2024-03-01 10:00:00",
        "2024-03-01 10:00:00.000x",
        "",
        "2024-03-01 24:00:00.000",
    ]:
        assert one(spark, strict_millis_ts, bad) is None, bad


def test_strict_seconds_and_iso(spark):
    assert one(spark, strict_seconds_ts, "2024-04-30 23:59:59") == dt.datetime(2024, 4, 30, 23, 59, 59)
    assert one(spark, strict_seconds_ts, "2024-04-31 10:00:00") is None
    assert one(spark, strict_seconds_ts, "2024/04/01 10:00:00") is None
    assert one(spark, iso_utc_ts, "2024-03-01T01:03:04Z") == dt.datetime(2024, 3, 1, 1, 3, 4)
    assert one(spark, iso_utc_ts, "2024-03-01 01:03:04") is None


def test_date_in_name(spark):
    assert one(spark, date_in_name, "2024/03/gate-2024-03-01-2.csv") == dt.date(2024, 3, 1)
    assert one(spark, date_in_name, "2024/03/gate.csv") is None


def test_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [("2024-03-01 09:00:00", "2024-03-01 17:30:59.999"), ("2024-03-01 09:01:30", "2024-03-01 09:00:00")],
        "a string, b string",
    ).select(F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    assert got == [510.0, -1.0]


def test_space_tokens_follow_java_split(spark):
    cases = {
        "a  b": ["a", "", "b"],
        " a  ": ["", "a"],
        "": [""],
        "  ": [],
        "A a a,": ["A", "a", "a,"],
        "x\ty ": ["x\ty"],
    }
    for text, want in cases.items():
        assert one(spark, space_tokens, text) == want, text


def test_hashtags_in_text(spark):
    got = one(spark, hashtags_in_text, "#a #a #A #a, # x#y")
    assert sorted(got) == sorted(["a", "a", "A", "a,", ""])


def test_sentences_and_longest(spark):
    text = "Hello there.  Wait... what?! ok\nfine. tail"
    assert one(spark, sentences, text) == ["Hello there.", "Wait...", "what?!", "ok\nfine.", "tail"]
    assert one(spark, sentences, "   ") == []
    assert one(spark, sentences, "e.g.this stays") == ["e.g.this stays"]
    first_wins = spark.createDataFrame([(["ab", "cd", "e"],)], "v array<string>").select(longest(F.col("v"))).first()[0]
    assert first_wins == "ab"


def test_letter_words(spark):
    assert one(spark, letter_words, "Good, GREAT! don't 2day") == ["good", "great", "don", "t", "day"]


def test_to_delimited_keeps_positions_for_nulls(spark):
    df = spark.createDataFrame([("a", None, -3)], "x string, y string, z long")
    assert df.select(to_delimited(["x", "y", "z"])).first()[0] == "a,,-3"


def test_integers_end_with_their_digits(spark):
    values = ["25", "25\u0085", "25\n", " 25 ", "+25", "2 5"]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(strict_long("v").alias("strict"), lenient_long("v").alias("lenient")).collect()
    assert [r.strict for r in got] == [25, None, None, None, 25, None]
    assert [r.lenient for r in got] == [25, None, 25, 25, 25, None]
