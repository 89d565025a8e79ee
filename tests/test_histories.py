"""Changes of rate, survival and outbreaks against plain calculations, on made-up students."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from rollcall.operators import histories, outbreaks

HISTORY = "sc int, sn long, days array<struct<dt: date, dy: int, absent: boolean>>"


def _history(sc, sn, away, first=dt.date(2024, 1, 1)):
    return sc, sn, [(first + dt.timedelta(i), i, bool(a)) for i, a in enumerate(away)]


def _plain_changes(away):
    """The cheapest of all divisions into segments of ten days or more, found by trying each one."""
    n = len(away)
    def cost(a, b):
        k, m = sum(away[a:b]), b - a
        return -2 * sum(x * math.log(x / m) for x in (k, m - k) if x)
    options = []
    for size in range(n // 10):
        for cuts in itertools.combinations(range(10, n - 9), size):
            edges = (0, *cuts, n)
            if all(b - a >= 10 for a, b in itertools.pairwise(edges)):
                options.append((sum(cost(a, b) for a, b in itertools.pairwise(edges)) + 3 * math.log(n) * size, list(cuts)))
    least = min((c for c, _ in options), default=0)
    return min((cuts + [n] for c, cuts in options if c <= least + 1e-9), default=[n])[:-1]


def test_changes_are_the_cheapest_division():
    rng = random.Random(4)
    series = [[], [1], [1] * 19, [0] * 10 + [1] * 10, [1] * 40, [0, 1] * 20]
    for _ in range(80):
        rates = [rng.random() ** 2 for _ in range(3)]
        series.append([int(rng.random() < rates[i * 3 // 45]) for i in range(rng.randrange(15, 45))])
    assert histories.change_places([np.array(s, int) for s in series]) == [_plain_changes(s) for s in series]
    assert any(_plain_changes(s) for s in series)


def test_changes_come_with_their_day_and_rates(spark):
    rows = spark.createDataFrame([_history(1, 1, [0] * 30 + [1, 1, 0, 1] * 5), _history(1, 2, [0] * 50), _history(1, 3, [1])], HISTORY)
    assert [tuple(r) for r in histories.absence_change_points(rows).collect()] == [(1, 1, dt.date(2024, 1, 31), 0.0, 0.75)]


def test_survival_follows_a_table_worked_by_hand(spark):
    away = lambda n, *missed: [i + 1 in missed for i in range(n)]
    rows = [_history(1, 1, away(40, 1, 2)),          # a tenth on day 20
            _history(1, 2, away(40, 1, 25, 30)),     # three of 30
            _history(1, 3, away(25)), _history(1, 4, away(40)),  # leaves; stays below
            _history(1, 5, away(19, *range(1, 20))),  # leaves before being judged
            _history(2, 1, away(20, 1, 2))]
    got = [tuple(r) for r in histories.time_to_chronic(spark.createDataFrame(rows, HISTORY)).orderBy("sc", "t").collect()]
    assert got == [(1, 20, 4, 1, 0.75), (1, 30, 2, 1, 0.375), (2, 20, 1, 1, 0.0)]


@pytest.fixture(scope="module")
def school():
    """Sixty students of two grades over sixty days; each stays away one day in twelve."""
    rng = random.Random(7)
    return {sn: [rng.random() < 1 / 12 for _ in range(60)] for sn in range(60)}


def _found(spark, course, replicates=99):
    rows = spark.createDataFrame([_history(1, sn, away) for sn, away in course.items()], HISTORY)
    grades = spark.createDataFrame([(1, sn, sn % 2) for sn in course], "sc int, sn long, gr int")
    return {r.gr: r for r in outbreaks.absence_outbreaks(rows, grades, replicates).collect()}


def test_windows_score_as_a_plain_scan_does(spark, school):
    found = _found(spark, school, 9)
    assert set(found) == {0, 1, None}
    for gr, r in found.items():
        group = [away for sn, away in school.items() if gr is None or sn % 2 == gr]
        daily = [sum(day) for day in zip(*group)]
        every = sum(daily)
        def score(i, j):
            a, e = sum(daily[i:j]), (j - i) * every / 60
            return 0 if a <= e else a * math.log(a / e) + ((every - a) * math.log((every - a) / (every - e)) if every > a else 0)
        best = max(((score(i, j), -i, -j) for i in range(60) for j in range(i + 1, min(i + 10, 60) + 1)))
        days = dt.date(2024, 1, 1) + dt.timedelta(-best[1]), dt.date(2024, 1, 1) + dt.timedelta(-best[2] - 1)
        assert (r.first_day, r.last_day) == days and r.score == pytest.approx(best[0])
        assert r.absent == sum(daily[-best[1]:-best[2]])


def test_a_wave_of_illness_stands_out_and_habits_do_not(spark, school):
    calm = _found(spark, school)
    assert min(r.p_value for r in calm.values()) > 0.05
    ill = {sn: [a or (sn % 2 == 0 and 30 <= i < 34 and sn % 3 > 0) for i, a in enumerate(away)] for sn, away in school.items()}
    wave = _found(spark, ill)[0]
    assert wave.p_value <= 0.02
    assert wave.first_day == dt.date(2024, 1, 31) and wave.last_day == dt.date(2024, 2, 3)


def test_turned_years_are_counted_by_group(spark, monkeypatch):
    """Made-up students: every replicate keeps a student's absences and their distances, on the student's own dates."""
    monkeypatch.setattr(outbreaks, "_HELD", 1)
    day = lambda n: dt.date(2024, 1, n)
    dates = [day(n) for n in (2, 3, 5, 8, 9)]
    rows = spark.createDataFrame([(1, 3, 10, dates, [0, 1]), (1, 4, 11, dates[1:], [2]), (2, 3, 12, dates[:1], [0])],
                                 "sc int, gr int, sn long, dates array<date>, missed array<int>")
    found = {}
    for r in outbreaks._turned_counts(rows, day(1), day(20), 50).collect():
        found.setdefault((r.sc, r.gr, r.replicate), []).extend([r.dt] * r.away)
    assert len(found) == 150
    pairs = {frozenset((a, b)) for a, b in zip(dates, dates[1:] + dates[:1])}
    assert {frozenset(found[1, 3, r]) for r in range(1, 51)} == pairs
    assert {tuple(found[1, 4, r]) for r in range(1, 51)} == {(d,) for d in dates[1:]}
    assert all(found[2, 3, r] == dates[:1] for r in range(1, 51))
