"""Time-use survey: typed parse, cohort filter, top-k, exports and ad-hoc SQL.

Raw input: ``survey_lines(line_no, line)``, 23 comma-separated fields with
a header line that may repeat in another case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.parsing import field, lenient_long, parse_once, split_fields
from opsight.functions.render import to_delimited
from opsight.operators.filters import drop_header, filter_cohort
from opsight.operators.topk import global_positions, top_k
from opsight.session import run_dir
from opsight.sources.batch import read_table

# Field names in file order; True marks an integer field.
SURVEY_FIELDS: list[tuple[str, bool]] = [
    ("educationLevel", False), ("age", True), ("ageRange", False), ("employmentStatus", False),
    ("gender", False), ("children", True), ("weeklyEarnings", True), ("year", True),
    ("weeklyHoursWorked", True), ("sleeping", True), ("grooming", True), ("housework", True),
    ("foodDrinkPrep", True), ("caringforChildren", True), ("playingwithChildren", True),
    ("jobSearching", True), ("shopping", True), ("eatingandDrinking", True),
    ("socializingRelaxing", True), ("television", True), ("golfing", True), ("running", True),
    ("volunteering", True),
]
FIELD_NAMES = [name for name, _ in SURVEY_FIELDS]

SURVEY_TABLE = "record_table"


def parse_survey(lines: DataFrame) -> DataFrame:
    """One typed row per non-header line.

    Parsing runs from field 0 upward and stops at the first field that is
    missing or, for an integer field, not an integer (after trimming
    characters up to U+0020). That field and every later one default to 0
    or null; ``fail_pos`` is where parsing stopped (null when all parsed).
    Fields past position 22 are ignored.
    """
    body = drop_header(lines, "line_no", "line").select("line_no", split_fields("line").alias("_f"))
    f = F.col("_f")
    n = len(SURVEY_FIELDS)
    values = [lenient_long(field(f, i)) if is_int else field(f, i) for i, (_, is_int) in enumerate(SURVEY_FIELDS)]
    staged = parse_once(body, ["line_no"], [v.alias(f"_v{i}") for i, v in enumerate(values)])
    first_bad = F.array_position(F.array(*[F.col(f"_v{i}").isNull() for i in range(n)]), True)
    staged = staged.withColumn("fail_pos", F.when(first_bad > 0, (first_bad - 1).cast("int")))
    out = [F.col("line_no")]
    for i, (name, is_int) in enumerate(SURVEY_FIELDS):
        ok = F.col("fail_pos").isNull() | (F.col("fail_pos") > i)
        default = F.lit(0).cast("bigint") if is_int else F.lit(None).cast("string")
        out.append(F.when(ok, F.col(f"_v{i}")).otherwise(default).alias(name))
    out.append(F.col("fail_pos"))
    return staged.select(*out)


def cohort(parsed: DataFrame, gender: str = "male", ages=(20, 25), years: Sequence[int] = (2007, 2008)) -> DataFrame:
    """Respondents of the given gender (lower-cased, untrimmed), age range and years."""
    return filter_cohort(parsed, gender, ages, years)


def cohort_top(cohort_df: DataFrame, k: int = 5) -> DataFrame:
    """The k respondents with the most golfing minutes, ranked 1..k."""
    best = top_k(cohort_df, [F.desc("golfing"), F.asc("line_no")], k)
    return best.select("rank", "line_no", "golfing", "age", "year")


def cohort_sorted(cohort_df: DataFrame) -> DataFrame:
    """Every cohort row with its position in one global golfing-descending order."""
    ordered = global_positions(cohort_df.select("line_no", "golfing"), [F.desc("golfing"), F.asc("line_no")])
    return ordered.select("position", "line_no", "golfing")


def cohort_records(cohort_df: DataFrame) -> DataFrame:
    """Each respondent as one comma-joined record of the 23 parsed fields."""
    return cohort_df.select("line_no", to_delimited(FIELD_NAMES).alias("record"))


def activity_averages(parsed: DataFrame) -> DataFrame:
    """Mean minutes of selected activities per year and sex, fully parsed rows only."""
    g = F.lower(F.regexp_replace("gender", r"^\s+|\s+$", ""))
    sex = F.when(g == "male", "male").when(g == "female", "female").otherwise("other")
    return (
        parsed.filter(F.col("fail_pos").isNull())
        .groupBy("year", sex.alias("sex"))
        .agg(
            F.count(F.lit(1)).alias("respondents"),
            F.avg("sleeping").alias("avg_sleeping"),
            F.avg("television").alias("avg_television"),
            F.avg("golfing").alias("avg_golfing"),
            F.avg("volunteering").alias("avg_volunteering"),
        )
    )


def minutes_medians(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate medians of sleeping and television per year."""
    return (
        parsed.filter(F.col("fail_pos").isNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("sleeping", 0.5, accuracy).cast("double").alias("sleeping_p50"),
            F.percentile_approx("television", 0.5, accuracy).cast("double").alias("television_p50"),
        )
    )


def fail_positions(parsed: DataFrame) -> DataFrame:
    """Number of lines that stopped parsing at each field position."""
    return parsed.filter(F.col("fail_pos").isNotNull()).groupBy("fail_pos").agg(F.count(F.lit(1)).alias("rows"))


# Daily activity columns (minutes per day), in file order.
ACTIVITIES = FIELD_NAMES[9:]


def cohort_vs_rest(parsed: DataFrame, gender: str = "male", ages=(20, 25), years: Sequence[int] = (2007, 2008)) -> DataFrame:
    """Per activity, the cohort's average minutes next to all other fully parsed respondents'.

    One aggregate over the parsed rows computes both sides; the result is
    then unpivoted to one row per activity.
    """
    full = parsed.filter(F.col("fail_pos").isNull())
    in_cohort = F.coalesce(
        (F.lower("gender") == gender.lower()) & F.col("age").between(ages[0], ages[1]) & F.col("year").isin(list(years)),
        F.lit(False),
    )
    aggs = []
    for a in ACTIVITIES:
        aggs.append(F.avg(F.when(in_cohort, F.col(a))).alias(f"c_{a}"))
        aggs.append(F.avg(F.when(~in_cohort, F.col(a))).alias(f"r_{a}"))
    wide = full.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(a).alias("activity"), F.col(f"c_{a}").alias("cohort_avg"), F.col(f"r_{a}").alias("rest_avg")) for a in ACTIVITIES])
    return wide.select(F.inline(pairs))


def run_sql(spark: SparkSession, parsed: DataFrame, statement: str, table: str = SURVEY_TABLE) -> DataFrame:
    """Run a caller's SQL statement against the parsed survey registered as ``table``."""
    parsed.createOrReplaceTempView(table)
    return spark.sql(statement)


def run_cohort_top(parsed: DataFrame, export_path: str, k: int = 5, show=print) -> DataFrame:
    """Print the cohort's top k and export the whole, unsorted cohort as delimited records."""
    c = cohort(parsed).persist()  # used by the report and the export
    best = cohort_top(c, k)
    rows = best.collect()  # at most k rows
    for row in rows:
        show(row)
    cohort_records(c).write.mode("errorifexists").parquet(export_path)
    c.unpersist()
    return best.sparkSession.createDataFrame(rows, best.schema)


def run_survey_sql(spark: SparkSession, parsed: DataFrame, statement: str, out_path: str) -> DataFrame:
    """Run the statement, preview the result and save it as parquet."""
    result = run_sql(spark, parsed, statement)
    result.printSchema()
    result.show(20, truncate=False)
    result.write.mode("errorifexists").parquet(out_path)
    return result


# (spark, data_dir) forms

def survey_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_survey(read_table(spark, data_dir, "survey_lines"))


def survey_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort(survey_parse(spark, data_dir))


def survey_cohort_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's top five, after printing them and exporting the whole cohort."""
    return run_cohort_top(survey_parse(spark, data_dir), f"{run_dir(spark, 'survey_cohort_top')}/cohort")


def survey_cohort_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort as delimited records, written to and read back from a parquet file set."""
    path = f"{run_dir(spark, 'survey_cohort_export')}/records"
    cohort_records(survey_cohort(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def survey_cohort_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_sorted(survey_cohort(spark, data_dir))


DEFAULT_SURVEY_SQL = (
    f"SELECT year, count(*) AS respondents, sum(golfing) AS golfing_minutes "
    f"FROM {SURVEY_TABLE} GROUP BY year"
)


def survey_sql(spark: SparkSession, data_dir: str, statement: str = DEFAULT_SURVEY_SQL) -> DataFrame:
    """The statement's result, after previewing it and saving it as parquet."""
    path = f"{run_dir(spark, 'survey_sql')}/result"
    run_survey_sql(spark, survey_parse(spark, data_dir), statement, path)
    return spark.read.parquet(path)


def survey_activity_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_averages(survey_parse(spark, data_dir))


def survey_minutes_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return minutes_medians(survey_parse(spark, data_dir))


def survey_cohort_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_vs_rest(survey_parse(spark, data_dir))


def survey_fail_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_positions(survey_parse(spark, data_dir))
