"""Connections and delay forecasts on small flight tables made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from opsight.plans import connections as C
from opsight.plans import forecast as P

HEADER = "Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay"


def flight(origin, dest, out, into, arr="0", dep="0", date="2024,3,1", carrier="C1", taxi="10", later="5"):
    return f"{date},5,0,{out},{later},{into},{carrier},1,T,{later},60,{later},{arr},{dep},{origin},{dest},500,{later},{taxi},0,NA,{later},NA,NA,NA,NA,NA"


def table(spark, lines):
    return spark.createDataFrame(list(enumerate([HEADER, *lines])), "line_no long, line string")


def connections(spark, lines, **limits):
    return {r.airport: (r.connections, r.missed) for r in C.missed_connections(C.timetable(table(spark, lines)), **limits).collect()}


@pytest.mark.parametrize("leaves, counts", [(1029, None), (1030, (1, 0)), (1300, (1, 0)), (1301, None)])
def test_connection_limits_are_included(spark, leaves, counts):
    lines = [flight("A", "H", 900, 1000), flight("H", "B", leaves, 1400)]
    assert connections(spark, lines).get("H") == counts


def test_delays_and_odd_values(spark):
    first = flight("A", "H", 900, 1000)
    cases = [
        ("10", "0", 1), ("10", "10", 0), ("NA", "0", 1), ("0", "12.5", 1), ("-5", "0", 0),
        ("9223372036854775807", "-9223372036854775808", 1),  # no overflow
    ]
    for arr, dep, missed in cases:
        lines = [flight("A", "H", 900, 1000, arr=arr), flight("H", "B", 1030, 1400, dep=dep)]
        assert connections(spark, lines)["H"] == (1, missed)
    over_midnight = [flight("A", "H", 2200, 10), flight("H", "B", 45, 200, date="2024,3,2"), flight("H", "B", 45, 200)]
    assert connections(spark, over_midnight) == {"H": (1, 0)}
    assert connections(spark, [first, first, flight("H", "B", 1100, 1200), flight("H", "B", 2400, 1200), flight("H", "B", 1161, 1200), flight("H", "B", 1100, 1200, date="2023,2,29")]) == {"H": (2, 0)}


def test_connections_equal_all_pairs(spark):
    draw = random.Random(6)
    made = [(draw.choice("HHHHAB"), draw.choice("HHHHAB"), draw.randint(0, 1300), draw.randint(1, 139), draw.randint(-20, 60), draw.randint(-20, 60)) for _ in range(400)]
    clock = lambda minute: minute // 60 * 100 + minute % 60
    lines = [flight(o, d, clock(t), clock(t + n), a, b) for o, d, t, n, a, b in made]
    want = {}
    for _, hub, t, n, late_in, _ in made:
        for start, _, leaves, _, _, late_out in made:
            if start == hub and 30 <= leaves - t - n <= 100:
                count, missed = want.get(hub, (0, 0))
                want[hub] = (count + 1, missed + (leaves + late_out - t - n - late_in < 30))
    assert connections(spark, lines, longest=100) == want


def _forecast(spark, lines, folder):
    flights = P.flights_at_take_off(table(spark, lines))
    model = P.learn(flights.filter("day < '2024-04-01'"), folder)
    return {r.line_no: r.forecast for r in model.forecast(flights.filter("day >= '2024-04-01'")).collect()}


def test_forecasts_learn_from_the_past_and_cope_with_new_names(spark, scratch):
    draw = random.Random(7)
    past, late = [], {"C1": 20, "C2": -10}
    for i in range(2000):
        carrier, dep, taxi = draw.choice(["C1", "C2"]), draw.randint(-5, 60), draw.randint(5, 30)
        past.append(flight("A", "B", 900, 1000, dep + late[carrier] + taxi // 2 + draw.randint(-3, 3), dep, f"2024,3,{1 + i % 30}", carrier, taxi))
    new = [("A", "10", "C1", "20"), ("A", "10", "C2", "20"), ("never seen", "10", "never seen", "20"), ("A", "10", "C1", "NA"), ("A", "NA", "C1", "20")]
    future = [flight(o, "B", 900, 1000, "NA", dep, "2024,4,2", carrier, taxi) for o, dep, carrier, taxi in new]
    got = _forecast(spark, past + future, f"{scratch}/a")
    assert sorted(got) == [2001, 2002, 2003, 2004]  # the last flight has no departure delay
    assert got[2001] == pytest.approx(40, abs=3) and got[2002] == pytest.approx(10, abs=3) and 10 < got[2003] < 40 and got[2004] is not None
    # What happens after take-off changes nothing.
    changed = [flight(o, "B", 900, 1000, "500", dep, "2024,4,2", carrier, taxi, later="77") for o, dep, carrier, taxi in new]
    assert _forecast(spark, past + changed, f"{scratch}/b") == pytest.approx(got)


def test_without_a_past_the_departure_delay_is_the_forecast(spark, scratch):
    assert _forecast(spark, [flight("A", "B", 900, 1000, "30", "12", "2024,4,2")], scratch) == {1: 12.0}


def test_forecasts_beat_simple_ones(spark, sf001, data_root):
    lines = spark.read.parquet(os.path.join(sf001, "flight_lines.parquet"))
    flights = P.flights_at_take_off(lines).filter("arr_delay is not null")
    median = flights.filter(F.col("day") < F.lit(P.FIRST_DAY)).agg(F.percentile("arr_delay", 0.5)).first()[0]
    both = flights.join(P.flight_arrival_forecast(spark, sf001), "line_no")
    error = lambda guess: F.avg(F.abs(F.col("arr_delay") - guess))
    own, constant, departure = both.agg(error(F.col("forecast")), error(F.lit(median)), error(F.col("dep_delay"))).first()
    assert own < 0.7 * constant and own < departure
