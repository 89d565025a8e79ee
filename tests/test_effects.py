"""The step at a band's limit against ordinary least squares, and mark sequences against a plain count; all made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from rollcall.operators import effects


def _jump(spark, rows, median=4):
    counts = spark.createDataFrame([(1, i, a) for i, (a, _) in enumerate(rows)], "sc int, sn long, num_all_day_abs long")
    later = spark.createDataFrame([(1, i, float(y)) for i, (_, y) in enumerate(rows)], "sc int, sn long, later double")
    cells = effects.around_bands(counts, spark.createDataFrame([(median,)], "num_days_avg_miss long"), later)
    day = dt.date(2024, 1, 30)
    keys = spark.createDataFrame([(day, b) for b in effects.BANDS], "run_date date, band string")
    return {r.band: r for r in effects.band_effect(cells.selectExpr("*", "date'2024-01-30' AS run_date"), keys).collect()}


@pytest.mark.parametrize("jump", [0.0, -0.2])
def test_the_step_is_that_of_least_squares(spark, jump):
    rng = random.Random(9)
    rows = [(a, 0.3 + 0.01 * a + jump * (a > 4) + rng.gauss(0, 0.05)) for a in (rng.randrange(0, 14) for _ in range(400))]
    found = _jump(spark, rows)
    for band, limit in (("yellowbar", 4), ("redbar", 8)):
        near = np.array([r for r in rows if limit - 4 < r[0] <= limit + 4])
        place, above = near[:, 0] - limit - 0.5, near[:, 0] > limit
        x = np.column_stack([np.ones(len(near)), above, place, above * place])
        inverse = np.linalg.inv(x.T @ x)
        beta = inverse @ x.T @ near[:, 1]
        error = near[:, 1] - x @ beta
        spread = np.sqrt((inverse @ (x.T * error ** 2) @ x @ inverse)[1, 1] * len(near) / (len(near) - 4))
        r = found[band]
        assert (r.students, r.effect, r.low, r.high) == (
            len(near), *(pytest.approx(v) for v in (beta[1], beta[1] - 1.96 * spread, beta[1] + 1.96 * spread)))
    step = found["yellowbar"]
    assert step.low < jump < step.high and (jump == 0) == (step.low < 0 < step.high)


def test_too_few_students_give_no_effect(spark):
    found = _jump(spark, [(3, 0.1), (4, 0.1), (5, 0.2), (5, 0.3), (5, 0.1), (5, 0.1)])
    assert found["yellowbar"].students == 6 and found["yellowbar"].effect is None and found["yellowbar"].low is None
    assert found["redbar"][2:] == (4, None, None, None)
    assert {r[2:] for r in _jump(spark, []).values()} == {(0, None, None, None)}


def test_sequences_are_those_of_a_plain_count(spark):
    rng = random.Random(3)
    first, marks = dt.date(2023, 9, 4), ("", None, "T", "A", "U")
    students = [(1, sn, 100 + sn, float(sn % 3 == 0)) for sn in range(45)]
    rows = [(1, sn, first + dt.timedelta(d), rng.choice(marks), rng.choice(marks[:4 if sn % 3 else 5]), *[None] * 6)
            for sn in range(40) for d in rng.sample(range(90), 5)]
    current = spark.createDataFrame(rows, "sc int, sn long, dt date, al string, " + ", ".join(f"a{i} string" for i in range(7)))
    table = spark.createDataFrame(students, "sc int, sn long, id long, label double")
    cutoff = first + dt.timedelta(80)
    courses = {sn: [{m for m in r[3:5] if m} for r in sorted((r for r in rows if r[1] == sn and r[2] <= cutoff), key=lambda r: r[2])]
               for sn in range(45)}
    def has(sn, wanted):
        rest = iter(courses[sn])
        return all(any(code in day for day in rest) for code in wanted)
    want = {}
    for size in range(1, 6):
        for wanted in itertools.product("ATU", repeat=size):
            chronic, other = (sum(has(s[1], wanted) for s in students if s[3] == label) for label in (1, 0))
            if chronic >= 3:
                want[wanted] = (chronic, other, pytest.approx(chronic / 15), pytest.approx(other / 30))
    got = {tuple(r.sequence): tuple(r)[1:] for r in effects.mark_sequences(current, table, cutoff).collect()}
    assert got == want and any(len(w) > 2 for w in want)


def test_students_are_counted_for_each_sequence(spark):
    """Made-up courses: codes serve once, on later and later dates, and any code of a date can."""
    courses = [[["A", "T"], ["T"], ["A"]], [["A", "T"]], [], [["T"], ["X"], ["A"], ["T"]], [["A"], ["A"]]]
    rows = spark.createDataFrame([(c,) for c in courses], "sequence array<array<string>>")
    wanted = [["A"], ["T"], ["A", "T"], ["T", "A"], ["A", "A"], ["A", "T", "A"], ["A", "A", "A"]]
    got = {tuple(r.found): r.students for r in effects._students_with(rows, wanted).collect()}
    assert got == {("A",): 4, ("T",): 3, ("A", "T"): 2, ("T", "A"): 2, ("A", "A"): 2, ("A", "T", "A"): 1, ("A", "A", "A"): 0}
    assert effects._students_with(rows, []).count() == 0
