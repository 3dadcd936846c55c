"""Social posts delivered as JSON lines: parsing, ingest, search and hashtags.

Raw input: ``post_lines(line_id, received_at, json)``, one JSON object per
line in delivery order. Lines may be truncated or not JSON at all, and the
same post may be delivered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsight.functions.parsing import iso_utc_ts
from opsight.functions.render import bracket_line
from opsight.functions.text import hashtags_in_text
from opsight.operators.aggregates import funnel_counts
from opsight.operators.filters import keyword_match
from opsight.operators.topk import top_k_per_group
from opsight.session import run_dir, use_utc
from opsight.sinks.batch import store
from opsight.sources.batch import read_table

_CORRUPT = "_corrupt"


def _post_schema(id_type: T.DataType) -> T.StructType:
    # Nested parts stay raw JSON text so a surprising type there never
    # invalidates the whole line; they are parsed separately when needed.
    return T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("created_at", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("text", T.StringType()),
            T.StructField("user", T.StringType()),
            T.StructField("entities", T.StringType()),
            T.StructField(_CORRUPT, T.StringType()),
        ]
    )


POST_SCHEMA = _post_schema(T.LongType())
_LOOSE_SCHEMA = _post_schema(T.StringType())
_OPTS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
USER_SCHEMA = "id bigint"
ENTITIES_SCHEMA = "hashtags array<struct<text: string>>"

# Posts count for the per-minute trend jobs when created no more than this
# long before arrival and no more than the lead after it.
LATENESS = "60 minutes"
LEAD = "5 minutes"


def parse_posts(lines: DataFrame, json_col: str = "json") -> DataFrame:
    """Add the parsed post fields to each feed line.

    Adds ``is_object`` (the line is one JSON object), ``is_post`` (an object
    whose id is an integer), ``post_id``, ``created_at_raw``, ``created_at``
    (UTC, null if absent or not ``yyyy-MM-ddTHH:mm:ssZ``), ``lang``,
    ``text``, ``user_json`` and ``entities_json``. Lines whose id is not an
    integer are re-read with a text id so their other fields stay usable;
    that second parse runs only for those rare lines.
    """
    raw = F.col(json_col)
    # The parse goes through a one-element generator: filters on parsed
    # fields cannot be pushed below a generator, so each line is parsed once
    # instead of once per predicate that refers to it.
    staged = lines.select("*", F.explode(F.array(F.from_json(raw, POST_SCHEMA, _OPTS))).alias("_p"))
    staged = staged.withColumn("_strict_ok", F.col("_p").isNotNull() & F.col(f"_p.{_CORRUPT}").isNull())
    staged = staged.withColumn(
        "_l", F.when(~F.col("_strict_ok"), F.from_json(raw, _LOOSE_SCHEMA, _OPTS))
    )
    # The JSON reader stops after the first value; trailing text makes the
    # line something other than one object, and so neither the only value of
    # a list nor of an object. Either test alone misses some closing brackets.
    alone = (F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1) & F.json_object_keys(F.concat(F.lit('{"a":'), raw, F.lit("}"))).isNotNull()
    closed = F.coalesce(raw.rlike(r"\}\s*$") & alone, F.lit(False))
    loose_ok = F.coalesce(F.col("_l").isNotNull() & F.col(f"_l.{_CORRUPT}").isNull(), F.lit(False))
    is_object = (F.col("_strict_ok") | loose_ok) & closed

    def part(name: str) -> Column:
        return F.when(is_object, F.when(F.col("_strict_ok"), F.col(f"_p.{name}")).otherwise(F.col(f"_l.{name}")))

    return staged.select(
        *lines.columns,
        is_object.alias("is_object"),
        (is_object & F.col("_strict_ok") & F.col("_p.id").isNotNull()).alias("is_post"),
        F.when(is_object & F.col("_strict_ok"), F.col("_p.id")).alias("post_id"),
        part("created_at").alias("created_at_raw"),
        iso_utc_ts(part("created_at")).alias("created_at"),
        part("lang").alias("lang"),
        part("text").alias("text"),
        part("user").alias("user_json"),
        part("entities").alias("entities_json"),
    )


def english(exact: bool = False, language: str = "en") -> Column:
    """JSON objects in the language, exactly or ignoring case."""
    lang = F.col("lang") == language if exact else F.lower("lang") == language.lower()
    return F.col("is_object") & F.coalesce(lang, F.lit(False))


def english_posts(posts: DataFrame, with_text: bool = True) -> DataFrame:
    """Objects whose lang is 'en' in any case; with ``with_text`` also non-null text."""
    cond = english()
    if with_text:
        cond = cond & F.col("text").isNotNull()
    return posts.filter(cond)


def entity_hashtags(entities_json: Column | str = "entities_json") -> Column:
    """Texts of ``entities.hashtags`` in order; null when that array is absent."""
    c = F.col(entities_json) if isinstance(entities_json, str) else entities_json
    return F.from_json(c, ENTITIES_SCHEMA).getField("hashtags").getField("text")


def within_lateness(created: Column | str = "created_at", received: Column | str = "received_at") -> Column:
    """Created no earlier than arrival minus the lateness and no later than arrival plus the lead."""
    c = F.col(created) if isinstance(created, str) else created
    r = F.col(received) if isinstance(received, str) else received
    return (c >= r - F.expr(f"INTERVAL {LATENESS}")) & (c <= r + F.expr(f"INTERVAL {LEAD}"))


# --------------------------------------------------------------------------- ingest

def typed_posts(posts: DataFrame) -> DataFrame:
    """Post rows with the columns of the posts table, one per delivery."""
    return posts.filter("is_post").select(
        "post_id",
        "created_at",
        "lang",
        "text",
        F.from_json("user_json", USER_SCHEMA).getField("id").alias("user_id"),
        entity_hashtags().alias("hashtags"),
        "received_at",
        "line_id",
    )


def first_deliveries(typed: DataFrame) -> DataFrame:
    """One row per post id: the earliest delivery, then the lowest line id.

    The rank filter lets Spark keep only each task's best row per id before
    the shuffle (window group limit).
    """
    w = Window.partitionBy("post_id").orderBy("received_at", "line_id")
    return typed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def malformed(posts: DataFrame) -> DataFrame:
    """Lines that are not a JSON object with an integer id, raw and unchanged."""
    return posts.filter(~F.col("is_post")).select("line_id", "received_at", "json")


# --------------------------------------------------------------------------- search

def search_matches(posts: DataFrame, keyword: str = "delay", language: str = "en") -> DataFrame:
    """Objects whose lang equals the language exactly and whose text holds the keyword (case-sensitive)."""
    return posts.filter(english(exact=True, language=language) & keyword_match("text", keyword, ignore_case=False)).select(
        "line_id", "text"
    )


def search_funnel(posts: DataFrame, keyword: str = "delay", language: str = "en") -> DataFrame:
    """All lines, objects in the language, and those also holding the keyword, in one pass."""
    eng = english(exact=True, language=language)
    return funnel_counts(
        posts,
        [
            ("total", F.lit(True)),
            ("english", eng),
            ("matching", eng & keyword_match("text", keyword, ignore_case=False)),
        ],
    )


def texts_by_lang(posts: DataFrame) -> DataFrame:
    """Non-null texts per lang value as given; lines without lang form the null group."""
    return posts.groupBy("lang").agg(F.count("text").alias("texts"))


def run_post_search(
    spark: SparkSession, posts: DataFrame, out_path: str, keyword: str = "delay", view: str = "posts", show=print, lang: str = "en"
) -> DataFrame:
    """Register the posts as a SQL view, export matching texts as ``[text]`` lines, print the counts."""
    posts.createOrReplaceTempView(view)
    matches = spark.sql(
        f"SELECT line_id, text FROM {view} WHERE is_object AND lang = :lang AND contains(text, :kw)",
        args={"kw": keyword, "lang": lang},
    )
    matches.select(bracket_line("text").alias("value")).write.mode("errorifexists").text(out_path)
    # One pass gives the per-language counts and, summed over them, the funnel.
    eng = english(exact=True, language=lang)
    per_lang = posts.groupBy("lang").agg(
        F.count("text").alias("texts"),
        F.count(F.lit(1)).alias("_total"),
        F.count_if(eng).alias("_english"),
        F.count_if(eng & keyword_match("text", keyword, ignore_case=False)).alias("_matching"),
    ).collect()  # one row per language value
    show(Row(
        total=sum(r["_total"] for r in per_lang),
        english=sum(r["_english"] for r in per_lang),
        matching=sum(r["_matching"] for r in per_lang),
    ))
    for r in per_lang:
        show(Row(lang=r["lang"], texts=r["texts"]))
    return matches


# --------------------------------------------------------------------------- hashtags

def text_hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each tag written in the text of English posts (case kept)."""
    eng = english_posts(posts)
    return eng.select(F.explode(hashtags_in_text("text")).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("count")
    )


def daily_hashtag_posts(first: DataFrame) -> DataFrame:
    """Distinct posts per UTC day and lower-cased entity hashtag."""
    rows = first.filter(F.col("created_at").isNotNull() & F.col("hashtags").isNotNull()).select(
        F.to_date("created_at").alias("day"),
        F.explode(F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))).alias("tag"),
    )
    return rows.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))


def user_activity_top(first: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k accounts with the most English posts and their distinct hashtag texts.

    Ranked by posts, ties by user id. Posts are one row per post id (first
    deliveries); a very active account is combined per task before the
    shuffle and only k rows per day and task reach the ranking.
    """
    eng = first.filter(
        (F.lower("lang") == "en") & F.col("created_at").isNotNull() & F.col("user_id").isNotNull()
    )
    rows_ = eng.select(
        F.to_date("created_at").alias("day"), "user_id", "post_id", F.explode_outer("hashtags").alias("tag")
    )
    # Distinct counts are planned as a two-level aggregation, so an account
    # with a large share of all posts never gathers its rows in one list.
    per_user = rows_.groupBy("day", "user_id").agg(
        F.count_distinct("post_id").alias("posts"), F.count_distinct("tag").alias("hashtags")
    )
    best = top_k_per_group(per_user, ["day"], [F.desc("posts"), F.asc("user_id")], k)
    return best.select("day", "rank", "user_id", "posts", "hashtags")


def outside_lateness(posts: DataFrame) -> DataFrame:
    """English posts with text whose creation time is missing, bad, too old or too far ahead."""
    eng = english_posts(posts)
    ok = F.coalesce(within_lateness(), F.lit(False))
    return eng.filter(~ok).select("line_id", "received_at", "created_at")


# --------------------------------------------------------------------------- (spark, data_dir) forms

def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_posts(read_table(spark, data_dir, "post_lines"))


def stored_posts(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Id, language and text of every feed line, parsed once and stored for the several outputs of a job."""
    return store(read_posts(spark, data_dir).select("line_id", "is_object", "lang", "text"), f"{folder}/posts")


def post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_deliveries(typed_posts(read_posts(spark, data_dir)))


def post_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed(read_posts(spark, data_dir))


def post_search(spark: SparkSession, data_dir: str, keyword: str = "delay", lang: str = "en") -> DataFrame:
    """Matching texts, after exporting them and printing the funnel and per-language counts."""
    folder = run_dir(spark, "post_search")
    return run_post_search(spark, stored_posts(spark, data_dir, folder), f"{folder}/texts", keyword, lang=lang)


def post_search_funnel(spark: SparkSession, data_dir: str, keyword: str = "delay", lang: str = "en") -> DataFrame:
    return search_funnel(read_posts(spark, data_dir), keyword, lang)


def post_text_count_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    return texts_by_lang(read_posts(spark, data_dir))


def post_text_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_hashtag_counts(read_posts(spark, data_dir))


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_hashtag_posts(post_ingest(spark, data_dir))


def post_user_activity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_top(post_ingest(spark, data_dir))


def posts_outside_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return outside_lateness(read_posts(spark, data_dir))
