"""Column functions and small operators on rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from rollcall.functions.dates import day_label, week_start
from rollcall.functions.marks import code_label, mark_color, period_meets
from rollcall.operators.report import exact_median
from rollcall.sources.tables import SchemaMismatch, check_schema
from rollcall.sources.schemas import CALENDAR


def test_median_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0,), (1,), (4,), (7,)], "v bigint")
    assert exact_median(df, "v").collect()[0]["median"] == 2
    df = spark.createDataFrame([(3,), (4,)], "v bigint")
    assert exact_median(df, "v").collect()[0]["median"] == 4
    empty = spark.createDataFrame([], "v bigint")
    assert exact_median(empty, "v").count() == 0


def test_labels_and_colours(spark):
    df = spark.createDataFrame(
        [("T", "Tardy", 1, 3), ("I", "Illness", 0, 2), ("A", "Absent", 0, 1), ("E", "Excused", 0, 4),
         ("F", "Field trip", 1, 5), ("S", "Office", 1, 6), ("Q", None, None, None)],
        "code string, ti string, ad int, ty int")
    got = [tuple(r) for r in df.select(code_label("code", "ti"), mark_color("code", "ad", "ty")).collect()]
    assert got == [("T - Tardy", "yellowbg"), ("I - Illness", "greenbg"), ("A - Absent", "redbg"),
                   ("E - Excused", "redbg"), ("F - Field trip", "greenbg"), ("S - Office", ""), ("Q", "")]


def test_period_flags(spark):
    df = spark.createDataFrame([("",), ("135",), (None,)], "bl string")
    got = [tuple(r) for r in df.select(*[period_meets("bl", k) for k in range(7)]).collect()]
    assert got == [tuple("X" * 7), ("", "X", "", "X", "", "X", ""), tuple("" for _ in range(7))]


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 20),), (dt.date(2024, 2, 25),)], "d date")
    got = [tuple(r) for r in df.select(day_label("d"), week_start("d")).collect()]
    assert got == [("Tuesday 2/20", dt.date(2024, 2, 19)), ("Sunday 2/25", dt.date(2024, 2, 19))]


def test_schema_check_rejects_missing_and_mistyped(spark):
    bad = spark.createDataFrame([(1, "2", dt.date(2024, 1, 1), "")], "sc int, dy string, dt date, ho string")
    with pytest.raises(SchemaMismatch) as err:
        check_schema("calendar", bad.schema, CALENDAR)
    assert "dy is string" in str(err.value) and "missing column bl" in str(err.value)
    check_schema("calendar", spark.createDataFrame([], CALENDAR).schema, CALENDAR)


def test_report_plan_has_no_python_or_cartesian_steps(spark, capsys):
    from rollcall.plans import weekly
    from tests.conftest import table_dir

    weekly.weekly_report(spark, table_dir("sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters" in plan
