"""Marks counted per spell, kept batches, and files that read back unchanged, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollcall.operators import absences, current, enrollment, trends


def test_two_ids_on_one_spell_count_a_mark_once(spark):
    day = dt.date(2024, 1, 9)
    spells = spark.createDataFrame([(1, 7, k, dt.date(2023, 8, 14), dt.date(2024, 2, 1)) for k in (100, 101)],
                                   "sc int, sn long, id long, ed date, ld date")
    marks = spark.createDataFrame([(1, 7, day, 1)], "sc int, sn long, dt date, w_all long")
    assert absences.covered_marks(spells, marks).count() == 1


def test_batches_are_kept_apart(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v int")
    path = str(tmp_path / "table")
    schema = rows().schema
    assert current.read_batches(spark, path, schema).count() == 0
    current.write_batch(rows(), path, 0)
    assert current.read_batches(spark, path, schema).count() == 0
    current.write_batch(rows((1, 1)), path, 1)
    current.write_batch(rows((2, 2)), path, 2)
    current.write_batch(rows((2, 3)), path, 2)
    assert sorted(tuple(r) for r in current.read_batches(spark, path, schema).collect()) == [(1, 1, 1), (2, 3, 2)]


def test_merging_keeps_repeated_rows_and_writes_changes_only(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v int")
    path = tmp_path / "merged"
    merge = lambda df: {tuple(r) for r in current.upsert_latest(spark, df, str(path), ["k"], [F.col("v").desc()]).collect()}
    assert merge(rows((1, 1), (1, 1))) == {(1, 1)}
    assert merge(rows((2, 2), (2, 2))) == {(1, 1), (2, 2)}
    before = sorted(path.rglob("*.parquet"))
    assert merge(rows((2, 2), (1, 1))) == {(1, 1), (2, 2)} and sorted(path.rglob("*.parquet")) == before
    assert merge(rows((2, 1), (1, 5))) == {(1, 5), (2, 2)}


def test_a_day_number_counts_once_and_so_does_a_student_on_a_date(spark):
    monday = dt.date(2024, 1, 8)
    day = lambda n: monday + dt.timedelta(n)
    # Day 1 has two dates; days 2 and 3 share one.
    calendar = spark.createDataFrame([(1, 1, day(0), ""), (1, 1, day(1), ""), (1, 2, day(2), ""), (1, 3, day(2), "")],
                                     "sc int, dy int, dt date, ho string")
    spells = spark.createDataFrame([(1, 7, 100, day(0), day(9))], "sc int, sn long, id long, ed date, ld date")
    students = spark.createDataFrame([(1, 7, 5)], "sc int, sn long, gr int")
    absent = spark.createDataFrame([(1, 7, 1, day(0))], "sc int, sn long, dy int, dt date")
    assert enrollment.membership_day_counts(spells, calendar).first().num_days_enr == 3
    week = trends.absence_trend_weekly(students, spells, calendar, absent).first()
    assert (week.days, week.absent_days) == (3, 1)
    assert trends.chronic_absence_rate(students, spells, calendar, absent).first().chronic == 1
    assert {r.dt: (r.enrolled, r.absent) for r in trends.school_daily_attendance_rate(spells, calendar, absent).collect()} == {
        day(0): (1, 1), day(1): (1, 1), day(2): (1, 0)}
