import datetime as dt

from pyspark.sql import functions as F

from opsight.plans import attendance as A
from tests.conftest import rows

HEADER = "display_name,emp_id,email,title,grade,location,join_date,manager_id,cost_center,unit,dept,status"


def roster_line(emp, unit="Core", dept="Research", name="Ann Lee"):
    # Made-up roster export line for the test; no real person.
    return f"{name},{emp},x@corp.example,Eng,G1,hq,2020-01-01,,CC1,{unit},{dept},active"


def roster(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def swipes(spark, items):
    """items: (day_of_file, seq, emp, 'yyyy-MM-dd HH:mm:ss.SSS', direction)."""
    data = []
    for i, (file_day, seq, emp, ts, direction) in enumerate(items):
        path = f"2024/03/gate-{file_day}-0.csv"
        data.append((i, path, f"{seq},R-1,gate,{emp},{ts},{direction}"))
    return spark.createDataFrame(data, "line_id long, file_path string, line string")


def test_roster_eligibility_rules(spark):
    lines = [
        HEADER,
        roster_line(1),
        HEADER.upper(),  # repeated header in another case
        roster_line(2, dept=" Inside Sales "),  # excluded value padded with spaces
        roster_line(3, dept="inside sales"),  # excluded value in another case stays
        roster_line(4),
        roster_line(4),  # duplicated id
        roster_line(5, unit="Fraud Analysis"),
        roster_line(6, dept="Agency Staff"),
        roster_line(6, dept="Research"),  # one excluded and one allowed line
        roster_line("x7"),  # not an integer
        "short,8,line",
        '"Last, First",9,x@corp.example,Eng,G1,hq,2020-01-01,,CC1,Core,Research,active',  # quoted comma shifts fields
        "",
    ]
    got = [r[0] for r in A.eligible_employees(roster(spark, lines)).orderBy("emp_id").collect()]
    assert got == [1, 3, 4, 6]


def test_attendance_edge_cases(spark):
    day = "2024-03-01"
    items = [
        # breaks are not subtracted
        (day, 1, 10, "2024-03-01 09:00:00.000", "in"),
        (day, 2, 10, "2024-03-01 12:00:00.000", "out"),
        (day, 3, 10, "2024-03-01 13:00:00.000", "IN"),
        (day, 4, 10, "2024-03-01 17:30:59.999", "out"),
        # sequence beats clock
        (day, 5, 11, "2024-03-01 10:00:00.000", "in"),
        (day, 6, 11, "2024-03-01 08:00:00.000", "in"),
        (day, 7, 11, "2024-03-01 11:00:00.000", "out"),
        # negative span truncates toward zero
        (day, 8, 12, "2024-03-01 09:00:00.000", "out"),
        (day, 9, 12, "2024-03-01 09:01:30.000", "in"),
        # unknown direction and a padded 'in' are exits
        (day, 10, 13, "2024-03-01 09:00:00.000", "in"),
        (day, 11, 13, "2024-03-01 09:10:00.000", " in"),
        # one side only
        (day, 12, 14, "2024-03-01 09:00:00.000", "in"),
        # shift crossing midnight
        (day, 13, 15, "2024-03-01 22:00:00.000", "in"),
        ("2024-03-02", 14, 15, "2024-03-02 06:00:00.000", "out"),
        # not on the roster
        (day, 15, 99, "2024-03-01 09:00:00.000", "in"),
        (day, 16, 99, "2024-03-01 10:00:00.000", "out"),
        # exact repeat of a line
        (day, 2, 10, "2024-03-01 12:00:00.000", "out"),
    ]
    eligible = A.eligible_employees(roster(spark, [HEADER] + [roster_line(e) for e in range(10, 16)]))
    att = A.attendance(A.swipe_rows(swipes(spark, items)), eligible)
    got = {(r["empid"]): r["duration"] for r in att.collect()}
    assert got == {10: 510.0, 11: 60.0, 12: -1.0, 13: 10.0}
    incomplete = rows(A.incomplete_days(A.employee_days(A.swipe_rows(swipes(spark, items)), eligible)))
    assert incomplete == [
        (dt.date(2024, 3, 1), 14, True, False),
        (dt.date(2024, 3, 1), 15, True, False),
        (dt.date(2024, 3, 2), 15, False, True),
    ]


def test_quarantine_reasons_and_dedup(spark):
    data = [
        (0, "2024/03/gate-2024-03-01-0.csv", "1,R,g,10,2024-03-01 09:00:00.000,in"),
        (1, "2024/03/gate-2024-03-01-0.csv", "1,R,g,10,2024-03-01 09:00:00.000,in"),
        (2, "2024/03/gate-2024-03-01-0.csv", "1,R,g,10,2024-03-01 09:00:00.000"),
        (3, "2024/03/gate-2024-03-01-0.csv", "x,R,g,10,2024-03-01 09:00:00.000,in"),
        (4, "2024/03/gate-2024-03-01-0.csv", "2,R,g,1 0,2024-03-01 09:00:00.000,in"),
        (5, "2024/03/gate-2024-03-01-0.csv", "3,R,g,10,2024-02-30 09:00:00.000,in"),
        (6, "2024/03/gate-2024-03-01-0.csv", "3,R,g,10,2024-03-01 09:00:00,in"),
    ]
    lines = spark.createDataFrame(data, "line_id long, file_path string, line string")
    assert rows(A.quarantined_swipes(lines), "line_id", "reason") == [
        (2, "fields"), (3, "seq"), (4, "emp_id"), (5, "time"), (6, "time")
    ]
    valid = A.valid_swipes(lines).collect()
    assert [(r["line_id"], r["file_date"], r["is_entry"]) for r in valid] == [(0, dt.date(2024, 3, 1), True)]


def test_daily_reads_only_two_file_groups(spark):
    items = [
        ("2024-03-14", 1, 10, "2024-03-14 09:00:00.000", "in"),
        ("2024-03-15", 2, 10, "2024-03-14 17:00:00.000", "out"),  # uploaded a day late: seen
        ("2024-03-14", 3, 11, "2024-03-14 09:00:00.000", "in"),
        ("2024-03-17", 4, 11, "2024-03-14 17:00:00.000", "out"),  # three days late: missed
        ("2024-03-15", 5, 12, "2024-03-15 09:00:00.000", "in"),
        ("2024-03-15", 6, 12, "2024-03-15 10:00:00.000", "out"),  # the run day itself: not reported
    ]
    lines = swipes(spark, items)
    ros = roster(spark, [HEADER] + [roster_line(e) for e in (10, 11, 12)])
    got = rows(A.daily_attendance(lines, ros, [dt.date(2024, 3, 15)]), "entrydate", "empid", "duration")
    assert got == [(dt.date(2024, 3, 14), 10, 480.0)]
    missed = rows(A.swipes_missed_by_daily(A.valid_swipes(lines)), "line_id")
    assert missed == [(3,)]


def test_rerun_replaces_only_its_days(spark, scratch):
    items = [
        ("2024-03-01", 1, 10, "2024-03-01 09:00:00.000", "in"),
        ("2024-03-01", 2, 10, "2024-03-01 10:00:00.000", "out"),
        ("2024-03-02", 3, 10, "2024-03-02 09:00:00.000", "in"),
        ("2024-03-02", 4, 10, "2024-03-02 11:00:00.000", "out"),
    ]
    lines = swipes(spark, items)
    ros = roster(spark, [HEADER, roster_line(10)])
    table = f"{scratch}/attendance"
    A.run_daily(spark, lines, ros, [dt.date(2024, 3, 2), dt.date(2024, 3, 3)], table)
    A.run_daily(spark, lines, ros, [dt.date(2024, 3, 3)], table, rerun=True)
    A.run_daily(spark, lines, ros, [dt.date(2024, 3, 3)], table, rerun=True)
    got = rows(A.read_attendance(spark, table), "entrydate", "empid", "duration")
    assert got == [(dt.date(2024, 3, 1), 10, 60.0), (dt.date(2024, 3, 2), 10, 120.0)]
    A.run_daily(spark, lines, ros, [dt.date(2024, 3, 3)], table)  # a plain append duplicates
    assert A.read_attendance(spark, table).count() == 3
    A.run_daily(spark, lines.filter("line_id < 0"), ros, [dt.date(2024, 3, 3)], table, rerun=True)  # no swipes any more
    assert rows(A.read_attendance(spark, table), "entrydate") == [(dt.date(2024, 3, 1),)]


def test_daily_job_takes_files_of_any_name(spark):
    lines = swipes(spark, [("2024-03-14", 1, 10, "2024-03-14 09:00:00.000", "in"), ("2024-03-14", 2, 10, "2024-03-14 10:00:00.000", "out")])
    lines = lines.withColumn("file_path", F.regexp_replace("file_path", "gate", "lobby"))
    got = A.daily_attendance(lines, roster(spark, [HEADER, roster_line(10)]), [dt.date(2024, 3, 15)])
    assert rows(got, "entrydate", "duration") == [(dt.date(2024, 3, 14), 60.0)]


def test_distinct_employee_estimates_within_bound(spark, sf001):
    swipes_df = A.swipe_ingest(spark, sf001)
    exact = {r[0]: r[1] for r in swipes_df.groupBy(F.to_date("swipe_ts")).agg(F.count_distinct("emp_id")).collect()}
    approx = {r["swipe_date"]: r["employees"] for r in A.distinct_employees_per_day(swipes_df).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_duration_quantiles_rank_bound(spark, sf001):
    att = A.attendance_backfill(spark, sf001)
    q = {r["month"]: r for r in A.duration_quantiles(att).collect()}
    by_month = {}
    for r in att.select(F.trunc("entrydate", "month").alias("m"), "duration").collect():
        by_month.setdefault(r["m"], []).append(r["duration"])
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert q[month]["rows"] == n
        for qq, col in ((0.5, "p50"), (0.9, "p90")):
            v = q[month][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - qq * n) for p in positions) <= 0.01 * n + 1


def test_daily_gaps_show_late_uploads(spark):
    items = [
        ("2024-03-14", 1, 10, "2024-03-14 09:00:00.000", "in"),
        ("2024-03-15", 2, 10, "2024-03-14 17:00:00.000", "out"),
        ("2024-03-14", 3, 11, "2024-03-14 09:00:00.000", "in"),
        ("2024-03-17", 4, 11, "2024-03-14 17:00:00.000", "out"),
        ("2024-03-14", 5, 12, "2024-03-14 09:00:00.000", "in"),
        ("2024-03-14", 6, 12, "2024-03-14 10:00:00.000", "out"),
        ("2024-03-18", 7, 12, "2024-03-14 12:00:00.000", "out"),
    ]
    ros = roster(spark, [HEADER] + [roster_line(e) for e in (10, 11, 12)])
    got = rows(A.daily_gaps(swipes(spark, items), ros))
    assert got == [(dt.date(2024, 3, 14), 11, 480.0, None), (dt.date(2024, 3, 14), 12, 180.0, 60.0)]


def test_daily_job_over_dated_text_files(spark, scratch):
    import os

    def put(rel, text):
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)

    put("2024/03/gate-2024-03-31-0.csv", "1,R,g,10,2024-03-31 09:00:00.000,in\n2,R,g,10,2024-03-31 12:00:00.000,OUT\n")
    put("2024/04/gate-2024-04-01-0.csv", "3,R,g,10,2024-03-31 17:00:00.000,out\n")
    put("2024/04/gate-2024-04-03-0.csv", "4,R,g,10,2024-03-31 18:00:00.000,out\n")  # too late for this run
    ros = roster(spark, [HEADER, roster_line(10)])
    got = rows(A.daily_attendance_from_files(spark, scratch, ros, dt.date(2024, 4, 1)), "entrydate", "empid", "duration")
    assert got == [(dt.date(2024, 3, 31), 10, 480.0)]


def test_catalog_table_append_and_day_rerun(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_hr LOCATION '{scratch}/test_hr.db'")
    table = "test_hr.attendance"
    day1 = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 10, dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 10), 60.0)],
        "entrydate date, empid long, indate timestamp, outdate timestamp, duration double",
    )
    day2 = day1.withColumn("entrydate", F.lit(dt.date(2024, 3, 2)))
    A.write_attendance_table(spark, day1, table)
    A.write_attendance_table(spark, day2, table)
    A.write_attendance_table(spark, day2.withColumn("duration", F.lit(5.0)), table, replace_days=True)
    got = rows(spark.table(table), "entrydate", "empid", "duration")
    assert got == [(dt.date(2024, 3, 1), 10, 60.0), (dt.date(2024, 3, 2), 10, 5.0)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    A.write_attendance_table(spark, day2.filter("false"), table, replace_days=True, days=[dt.date(2024, 3, 2)])
    assert rows(spark.table(table), "entrydate") == [(dt.date(2024, 3, 1),)]


def test_daily_job_from_files_into_a_catalog_table(spark, scratch):
    import os

    def put(rel, text):
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)

    # Made-up roster export and badge-reader files for the test.
    put("roster.csv", "\n".join([HEADER, roster_line(10), HEADER.upper(), roster_line(11, dept="Agency Staff")]) + "\n")
    put("swipes/2024/03/gate-2024-03-14-0.csv", "1,R,g,10,2024-03-14 08:00:00.000,in\n2,R,g,11,2024-03-14 08:00:00.000,in\n")
    put("swipes/2024/03/gate-2024-03-15-0.csv", "3,R,g,10,2024-03-14 16:30:00.000,out\n4,R,g,11,2024-03-14 16:00:00.000,out\n")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_files LOCATION '{scratch}/test_files.db'")
    A.run_daily_from_files(spark, f"{scratch}/swipes", f"{scratch}/roster.csv", dt.date(2024, 3, 15), "test_files.attendance")
    got = rows(spark.table("test_files.attendance"), "entrydate", "empid", "duration")
    assert got == [(dt.date(2024, 3, 14), 10, 510.0)]


def test_badges_of_a_range_of_days_come_from_daily_summaries(spark, sf001):
    days = A.swipe_rows(spark.read.parquet(f"{sf001}/swipe_lines.parquet")).select(F.to_date("swipe_ts").alias("day"), "emp_id").distinct().collect()
    found = A.attendance_distinct_employees_range(spark, sf001, lengths=(1, 3, 30)).collect()
    assert {(r.last_day, r.days) for r in found} == {(d.day, n) for d in days for n in (1, 3, 30)}
    for r in found:
        exact = len({d.emp_id for d in days if 0 <= (r.last_day - d.day).days < r.days})
        assert abs(r.employees - exact) <= 0.05 * exact


def test_absences_skip_weekends(spark):
    day = "2024-03-01"  # a Friday
    items = [(day, 1, 1, "2024-03-04 09:00:00.000", "in"), (day, 2, 1, "2024-03-03 09:00:00.000", "in"), (day, 3, 1, "2024-03-08 09:00:00.000", "out"), (day, 4, 1, "2024-02-01 09:00:00.000", "out")]
    employees = spark.createDataFrame([(1,), (2,)], "emp_id long")
    got = rows(A.absences(A.swipe_rows(swipes(spark, items)), employees, dt.date(2024, 3, 1), dt.date(2024, 3, 10)))
    march = lambda d: dt.date(2024, 3, d)
    assert got == [(1, march(1), march(1), 1), (1, march(5), march(7), 3), (2, march(1), march(8), 6)]
    assert A.absences(A.swipe_rows(swipes(spark, items)), employees, march(2), march(3)).count() == 0  # no working day
