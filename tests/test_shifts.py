"""Stays, shifts and head counts on small swipe tables made up for the tests."""

import datetime as dt
import random

import pytest

from opsight.plans import shifts as S

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def table(spark, items):
    """items: (emp, seq, hours after START, is_entry)."""
    rows = [(i, e, s, START + dt.timedelta(milliseconds=round(h * 3_600_000)), d) for i, (e, s, h, d) in enumerate(items)]
    return spark.createDataFrame(rows, "line_id long, emp_id long, seq long, swipe_ts timestamp, is_entry boolean")


def plain_stays(items):
    order = sorted(range(len(items)), key=lambda i: (items[i][0], items[i][1], items[i][2], i))
    for i, j in zip(order, order[1:]):
        (e, _, start, entry), (other, _, end, again) = items[i], items[j]
        if e == other and entry and not again and 0 <= end - start <= 16:
            yield e, i, start, end


def plain_shifts(items):
    found = []
    for e, i, start, end in plain_stays(items):
        if found and found[-1][1] == e and start - found[-1][3] <= 6:
            found[-1][3:] = [end, found[-1][4] + 1, found[-1][5] + end - start]
        else:
            found.append([i, e, start, end, 1, end - start])
    return sorted((i, e, start, end, n, int(total * 60 + 1e-9)) for i, e, start, end, n, total in found)


def got_shifts(found):
    hours = lambda t: (t - dt.datetime(2024, 3, 4)).total_seconds() / 3600
    return sorted((r.line_id, r.empid, round(hours(r.started_at), 6), round(hours(r.ended_at), 6), r.stays, r.minutes) for r in S.shifts(found).collect())


def test_limits_are_included_and_midnight_does_not_split(spark, scratch):
    items = [
        (1, 1, 0, True), (1, 2, 16, False),  # exactly 16 hours
        (1, 3, 22, True), (1, 4, 23, False),  # exactly 6 hours later: same shift
        (1, 5, 29.001, True), (1, 6, 30, False),  # a little more: a new one
        (2, 1, 0, True), (2, 2, 16.001, False),  # too long
        (3, 1, 22, True), (3, 2, 30, False),  # over midnight
        (4, 1, 1, True), (4, 2, 2, True), (4, 3, 3, False), (4, 4, 4, False),  # only the middle pair
        (5, 1, 5, True), (5, 2, 4, False),  # the clock runs backwards
        (6, 1, 1, True), (6, 2, 1, False),  # no length
        (7, 1, 0, True), (7, 2, 0.0125, False), (7, 3, 1, True), (7, 4, 1.0125, False),  # twice 45 seconds are one minute
    ]
    got = got_shifts(S.stays(table(spark, items), scratch))
    assert got == plain_shifts(items)
    assert {(i, n, m) for i, _, _, _, n, m in got} == {(0, 2, 1020), (4, 1, 59), (8, 1, 480), (11, 1, 60), (16, 1, 0), (18, 2, 1)}


@pytest.mark.parametrize("large_key", [S.LARGE_KEY, 20])
def test_a_busy_badge_is_cut_without_changing_the_result(spark, scratch, large_key):
    draw = random.Random(4)
    items = [(draw.choice([1, 1, 1, 2, 3]), draw.randint(0, 300), draw.randint(0, 4000) / 8, draw.random() < 0.5) for _ in range(600)]
    items = [(e, s, s / 2 + h / 200, d) for e, s, h, d in items]
    found = S.stays(table(spark, items).repartition(3), scratch, large_key=large_key)
    assert got_shifts(found) == [(i, e, round(a, 6), round(b, 6), n, m) for i, e, a, b, n, m in plain_shifts([(e, s, round(h * 3_600_000) / 3_600_000, d) for e, s, h, d in items])]
    assert found.filter("cut").count() == (0 if large_key == S.LARGE_KEY else found.count())


def test_head_count_of_every_hour(spark, scratch):
    draw = random.Random(5)
    items = []
    for badge in range(150):
        start = draw.randint(0, 400) / 4
        items += [(badge, 1, start, True), (badge, 2, start + draw.choice([0, 0.25, 1, 3.5, 15]), False)]
    items += [(900, 1, 200, True), (900, 2, 210, False), (901, 1, 210, True), (901, 2, 211, False)]  # one leaves as another enters
    want = {}
    stays = [(a, b) for _, _, a, b in plain_stays(items)]
    for quarter in range(0, 4 * 230):  # all times lie on quarters of an hour
        inside = sum(a <= quarter / 4 < b for a, b in stays)
        if inside:
            want[quarter // 4] = max(want.get(quarter // 4, 0), inside)
    got = {(r.hour - dt.datetime(2024, 3, 4)).total_seconds() / 3600: r.peak for r in S.peak_per_hour(S.stays(table(spark, items), scratch)).collect()}
    assert got == want and got[205] == got[210] == 1


def test_no_swipes_give_no_rows(spark, scratch):
    found = S.stays(table(spark, [(1, 1, 0, True)]).limit(0), scratch)
    assert S.shifts(found).count() == 0 and S.peak_per_hour(found).count() == 0
