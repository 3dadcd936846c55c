from pyspark.sql import functions as F

from opsight.plans import flights as FL
from opsight.plans import survey as S
from tests.conftest import rows

SURVEY_HEADER = ",".join(S.FIELD_NAMES)


def survey_line(edu="Bachelor", age="22", gender="Male", year="2007", golfing="0", sleeping="400", bad_at=None):
    vals = [edu, age, "20 to 24", "Employed", gender, "1", "500", year, "40", sleeping, "60", "100", "50", "30", "20",
            "0", "30", "60", "200", "120", golfing, "0", "0"]
    if bad_at is not None:
        vals[bad_at] = "NA"
    return ",".join(vals)


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def test_parse_defaults_from_first_bad_field(spark):
    df = lines_df(spark, [SURVEY_HEADER, survey_line(bad_at=9), survey_line(age=" 23 "), SURVEY_HEADER.lower(), "Only,text"])
    parsed = {r["line_no"]: r for r in S.parse_survey(df).collect()}
    assert set(parsed) == {1, 2, 4}
    bad = parsed[1]
    assert bad["fail_pos"] == 9 and bad["year"] == 2007 and bad["sleeping"] == 0 and bad["volunteering"] == 0
    assert parsed[2]["age"] == 23 and parsed[2]["fail_pos"] is None
    short = parsed[4]
    assert short["fail_pos"] == 1 and short["educationLevel"] == "Only" and short["ageRange"] is None and short["age"] == 0


def test_cohort_rules_top_and_positions(spark):
    lines = [
        survey_line(age="19"), survey_line(age="20", golfing="5"), survey_line(age="25", golfing="9"),
        survey_line(age="26"), survey_line(year="2006"), survey_line(year="2009"), survey_line(gender="MALE", golfing="9"),
        survey_line(gender=" male"), survey_line(gender="Female"), survey_line(gender="", golfing="1"),
        survey_line(golfing="3"), survey_line(golfing="3"), survey_line(golfing="2"),
    ]
    parsed = S.parse_survey(lines_df(spark, [SURVEY_HEADER] + lines))
    cohort = S.cohort(parsed)
    assert sorted(r["line_no"] for r in cohort.collect()) == [2, 3, 7, 11, 12, 13]
    top = S.cohort_top(cohort).orderBy("rank").collect()
    assert [r["golfing"] for r in top] == [9, 9, 5, 3, 3]
    pos = S.cohort_sorted(cohort).orderBy("position").collect()
    assert [r["position"] for r in pos] == list(range(1, 7))
    assert [r["golfing"] for r in pos] == sorted([r["golfing"] for r in pos], reverse=True)
    rec = S.cohort_records(cohort).filter("line_no = 2").first()["record"]
    assert rec.count(",") == 22 and rec.startswith("Bachelor,20,")


def test_cohort_sorted_matches_brute_force_at_scale(spark, sf001):
    cohort = S.survey_cohort(spark, sf001)
    pos = S.cohort_sorted(cohort).orderBy("position").collect()
    assert [r["position"] for r in pos] == list(range(1, cohort.count() + 1))
    golf = [r["golfing"] for r in pos]
    assert golf == sorted(golf, reverse=True)


def test_survey_sql_runs_callers_statement(spark):
    parsed = S.parse_survey(lines_df(spark, [SURVEY_HEADER, survey_line(), survey_line(year="2008")]))
    got = S.run_sql(spark, parsed, "SELECT year, count(*) AS n FROM record_table GROUP BY year ORDER BY year").collect()
    assert [(r["year"], r["n"]) for r in got] == [(2007, 1), (2008, 1)]


FLIGHT_HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,"
                 "ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,"
                 "CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay")


def flight_line(num, arr="5", dep="1", origin="BNA", dest="ORD", cancelled="0", causes=("NA",) * 5):
    vals = ["2024", "3", "1", "5", "500", "500", "700", "700", "XX", num, "T1", "60", "60", "50", arr, dep, origin,
            dest, "300", "5", "10", cancelled, "NA", "0", *causes]
    return ",".join(vals)


def test_flight_cleaning_and_totals(spark):
    lines = [
        FLIGHT_HEADER,
        flight_line("1", arr="10", causes=("1", "2", "3", "4", "5")),
        flight_line("1", arr="-4", origin="QNA", dest="NAV"),
        flight_line("1", arr="NA", cancelled="1"),
        flight_line("2", arr="7"),
        flight_line("NA"), flight_line("na"),
        FLIGHT_HEADER.lower(),
        "too,short",
    ]
    df = spark.createDataFrame([(i, "f.csv", l) for i, l in enumerate(lines)], "line_no long, file_name string, line string")
    rec = FL.clean_records(df)
    assert rec.count() == 4
    assert rows(rec.filter("origin = 'QNA'"), "origin", "dest") == [("QNA", "NAV")]
    tot = {r["flight_num"]: r for r in FL.delay_totals(rec).collect()}
    assert tot["1"]["arr_delay"] == 6 and tot["1"]["carrier_delay"] == 1 and tot["1"]["late_aircraft_delay"] == 5
    assert (tot["1"]["origin"], tot["1"]["dest"]) == ("BNA", "ORD")  # the most frequent route
    routes = {(r["origin"], r["dest"]): r for r in FL.route_totals(df).collect()}
    bna = routes[("BNA", "ORD")]
    assert (bna["flights"], bna["cancelled"], bna["arr_delay_sum"]) == (3, 1, 17)
    assert abs(bna["arr_delay_avg"] - 8.5) < 1e-9
    top = FL.top_delayed(FL.delay_totals(rec)).collect()
    assert [(r["rank"], r["flight_num"]) for r in top] == [(1, "2"), (2, "1")]


def test_route_comes_from_one_record(spark, sf001):
    rec = FL.flight_records(spark, sf001)
    pairs = rec.select("flight_num", "origin", "dest").distinct()
    tot = FL.delay_totals(rec)
    assert tot.join(pairs, ["flight_num", "origin", "dest"], "left_anti").count() == 0
    assert tot.count() == rec.select("flight_num").distinct().count()
    ten = FL.first_rows(tot)
    assert ten.count() == 10 and ten.join(tot, tot.columns, "left_anti").count() == 0


def test_flight_approximations(spark, sf001):
    rec = FL.flight_records(spark, sf001)
    exact = rec.select("flight_num").distinct().count()
    approx = FL.key_count_approx(rec).first()["keys"]
    assert abs(approx - exact) <= 0.02 * exact
    lines = FL._lines(spark, sf001)
    q = {r["origin"]: r for r in FL.arrival_delay_quantiles(lines).collect()}
    values = {}
    kept = FL.kept_lines(lines)
    for r in kept.select(F.get("_f", 16).alias("o"), F.get("_f", 14).alias("a")).collect():
        if r["a"] is not None and r["a"].lstrip("+-").isdigit():
            values.setdefault(r["o"], []).append(int(r["a"]))
    assert set(values) == set(q)
    for origin, vs in values.items():
        vs.sort()
        n = len(vs)
        for qq, col in ((0.5, "p50"), (0.95, "p95")):
            positions = [i + 1 for i, x in enumerate(vs) if x == q[origin][col]]
            assert positions and min(abs(p - qq * n) for p in positions) <= 0.01 * n + 1


def test_survey_medians_rank_bound(spark, sf001):
    parsed = S.survey_parse(spark, sf001)
    q = {r["year"]: r for r in S.minutes_medians(parsed).collect()}
    values = {}
    for r in parsed.filter("fail_pos IS NULL").select("year", "sleeping", "television").collect():
        values.setdefault(r["year"], []).append(r)
    assert set(values) == set(q)
    for year, rs in values.items():
        n = len(rs)
        assert q[year]["n"] == n
        for col in ("sleeping", "television"):
            vs = sorted(r[col] for r in rs)
            positions = [i + 1 for i, x in enumerate(vs) if x == q[year][f"{col}_p50"]]
            assert positions and min(abs(p - n / 2) for p in positions) <= 0.01 * n + 1


def test_global_positions_with_columns_outside_the_order(spark):
    from opsight.operators.topk import global_positions

    rows = spark.range(2_000_000).selectExpr("id", "id % 1000 as k", "uuid() as other")
    got = global_positions(rows, [F.desc("k"), F.asc("id")]).agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"), F.countDistinct("id")).first()
    assert tuple(got) == (2_000_000, 2_000_000, 1, 2_000_000, 2_000_000)
