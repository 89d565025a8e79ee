"""Jobs whose result SQL cannot state exactly: report properties, messages,
sketch tolerances, the risk model's held-out quality and the forecast rule."""

from __future__ import annotations

import datetime as dt
import re
import statistics

import pytest
from pyspark.sql import functions as F

from rollcall.operators import absences, enrollment
from rollcall.operators.report import REPORT_COLUMNS
from rollcall.plans import analysis, weekly
from tests.conftest import table_dir

SMALL = table_dir("sf0.001")
MID = table_dir("sf0.01")


def test_weekly_report_shape_and_cells(spark):
    report = weekly.weekly_report(spark, SMALL)
    counts = weekly.absence_counts(spark, SMALL)
    assert tuple(report.columns) == REPORT_COLUMNS
    assert len(REPORT_COLUMNS) == 86
    rows = report.collect()
    assert len(rows) == counts.count()
    for r in rows:
        for c in REPORT_COLUMNS[10:]:
            assert r[c] is not None, c
        assert 0 <= r["stumiss_width"] <= 100 and 0 <= r["avgmiss_width"] <= 100
        assert 100 in (r["stumiss_width"], r["avgmiss_width"])
        labels = r["codes_used"].split(", ") if r["codes_used"] else []
        assert len(labels) == len(set(labels))


def test_report_legend_matches_codes_legend(spark):
    report = {r["id"]: r["codes_used"] for r in weekly.weekly_report(spark, MID).collect()}
    legend = {r["id"]: r["codes_used"] for r in weekly.codes_legend(spark, MID).collect()}
    assert report == legend


def test_report_order(spark):
    counts = weekly.absence_counts(spark, SMALL)
    rep = weekly.weekly_report(spark, SMALL).select("id", "sc").collect()
    want = (counts.orderBy("num_class_abs", "id", "sc", "sn").select("id", "sc").collect())
    assert [tuple(r) for r in rep] == [tuple(r) for r in want]


def test_messages_fill_every_slot(spark):
    msgs = weekly.render_messages(spark, SMALL).collect()
    assert msgs
    for m in msgs:
        assert "{{" not in m["body"] and "}}" not in m["body"]
        assert "{{" not in m["subject"]


def test_approx_median_within_rank_error(spark):
    counts = analysis._all_counts(analysis.Tables(spark, MID), "2024-02-20")
    values = sorted(r[0] for r in counts.select("num_all_day_abs").collect())
    n = len(values)
    row = analysis.approx_cohort_median(spark, MID).collect()[0]
    assert row["n_rows"] == n
    positions = [i for i, v in enumerate(values) if v == row["approx_median"]]
    assert any(abs(p - n / 2) <= 0.01 * n + 1 for p in positions)


def test_approx_distinct_within_five_percent(spark):
    att = analysis.Tables(spark, MID).attendance.where(F.col("del") == 0)
    marks = att.select("sc", "sn", F.explode(F.array("al", "a0", "a1", "a2", "a3", "a4", "a5", "a6")).alias("code"))
    marks = marks.where(F.col("code").isNotNull() & (F.col("code") != ""))
    exact = {(r["sc"], r["code"]): r["n"] for r in
             marks.groupBy("sc", "code").agg(F.countDistinct("sn").alias("n")).collect()}
    approx = {(r["sc"], r["code"]): r["students"] for r in
              analysis.approx_distinct_students_by_code(spark, MID).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n + 1e-9, k


def test_approx_quantiles_within_rank_error(spark):
    counts = analysis._all_counts(analysis.Tables(spark, MID), "2024-02-20")
    rates: dict[int, list[float]] = {}
    for r in counts.select("sc", (F.col("num_all_day_abs") / F.col("num_days_enr")).alias("r")).collect():
        rates.setdefault(r["sc"], []).append(r["r"])
    got = analysis.approx_absence_quantiles(spark, MID).collect()
    assert len(got) == 9 * len(rates)
    for row in got:
        vals = sorted(rates[row["sc"]])
        n = len(vals)
        positions = [i for i, v in enumerate(vals) if abs(v - row["value"]) < 1e-12]
        assert any(abs(p - row["q"] * n) <= 0.01 * n + 1 for p in positions), row


def test_risk_scores_hold_out_quality(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = analysis.chronic_absence_risk_scores(spark, MID)
    risk = [r["risk"] for r in scored.select("risk").collect()]
    assert risk and all(0.0 <= x <= 1.0 for x in risk)
    held = scored.where("holdout")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    assert auc >= 0.70


def test_forecast_is_same_weekday_mean(spark):
    daily = {(r["sc"], r["dt"]): r["absent"] for r in
             analysis.school_daily_attendance_rate(spark, SMALL).collect()}
    out = analysis.absence_volume_forecast(spark, SMALL).collect()
    assert out
    import datetime as dt
    run = dt.date(2024, 2, 20)
    for row in out[:50]:
        same = sorted((d for (s, d) in daily if s == row["sc"] and d <= run and d.weekday() == row["dt"].weekday()),
                      reverse=True)[:4]
        assert row["basis_days"] == len(same)
        assert row["forecast_absent"] == pytest.approx(statistics.mean(daily[(row["sc"], d)] for d in same))
        assert run < row["dt"] <= run + dt.timedelta(days=21)


def test_forecast_beats_last_weeks_count(spark):
    from rollcall.operators.forecasting import absence_volume_forecast

    daily = analysis.school_daily_attendance_rate(spark, MID, "2024-03-08").cache()
    calendar = analysis.Tables(spark, MID).calendar
    error = {}
    for weeks in (1, 4):
        runs = [absence_volume_forecast(daily, calendar, run, history_weeks=weeks).join(daily, ["sc", "dt"])
                for run in ("2023-10-31", "2023-12-05", "2024-01-30")]
        error[weeks] = sum(df.agg(F.sum(F.abs(F.col("forecast_absent") - F.col("absent")))).first()[0] for df in runs)
    assert error[4] < error[1]


def _days_are_expanded(df, capsys):
    """Whether the plan joins each spell with every school day in it."""
    capsys.readouterr()
    df.explain()
    return re.search(r"dt#\d+ >= ed#\d+.*dt#\d+ <= ld#\d+", capsys.readouterr().out) is not None


def test_enrolled_days_are_counted_without_a_row_for_each(spark, capsys):
    """Made-up spells that overlap, leave a gap, and meet a day number with two dates; the plan expands no days."""
    day = lambda n: dt.date(2024, 1, n)
    spells = spark.createDataFrame(
        [(1, 7, 1, day(1), day(4)), (1, 7, 1, day(3), day(5)), (1, 7, 1, day(9), day(9)), (1, 8, 2, day(20), day(30)),
         (1, 8, 3, None, day(9)), (2, 8, 3, day(1), day(9))], "sc int, id long, sn long, ed date, ld date")
    calendar = spark.createDataFrame([(1, min(n, 9), day(n), "", "") for n in range(1, 11)] + [(1, 4, day(9), "", ""), (1, 2, day(2), "", "")],
                                     "sc int, dy int, dt date, ho string, bl string")
    counts = enrollment.membership_day_counts(spells, calendar)
    assert {tuple(r) for r in counts.collect()} == {(1, 1, 6)}
    assert not _days_are_expanded(counts, capsys)


def test_absence_quantiles_make_no_row_for_each_day(spark, capsys):
    assert not _days_are_expanded(analysis.approx_absence_quantiles(spark, SMALL), capsys)


def test_marks_are_weighed_in_one_row_for_each_day(spark):
    """Made-up marks, codes defined twice or null, and days that are repeated or meet in some periods only."""
    day = lambda n: dt.date(2024, 1, n)
    marks = [(1, 1, "A", "A", "T", None, ""), (1, 2, "A", "A", "A", "U", "A"), (1, 3, None, None, "A", None, None), (1, 4, "T", "", "T", "", ""),
             (2, 1, "A", "A", "A", "A", "A"), (1, 5, "A", "A", "A", "A", "A")]
    attendance = spark.createDataFrame(
        [(sc, 7, n, day(n), 0, al, a1, a2, a3, a4, None, None) for sc, n, al, a1, a2, a3, a4 in marks],
        "sc int, sn long, dy int, dt date, del int, al string, a1 string, a2 string, a3 string, a4 string, a5 string, a6 string")
    calendar = spark.createDataFrame([(1, 1, day(1), "", ""), (1, 2, day(2), "", "13"), (1, 2, day(2), "", ""), (1, 3, day(3), "", None),
                                      (1, 4, day(4), "", ""), (1, 5, day(5), "H", ""), (2, 1, day(1), "", "")],
                                     "sc int, dy int, dt date, ho string, bl string")
    codes = spark.createDataFrame([(1, "A", 0), (1, "A", 0), (1, "U", 0), (1, "T", 1), (1, "", None), (1, None, 0)], "sc int, cd string, ad int")
    keys = ["sc", "sn", "dt"]
    want = absences.weighted_marks(attendance, calendar, codes).groupBy(*keys).agg(F.sum("w_all"), F.sum("w_class"))
    got = [tuple(r) for r in absences.weighted_days(attendance, calendar, codes).collect()]
    assert sorted(got) == sorted(tuple(r) for r in want.collect())
    assert (1, 7, day(1), 2, 4) in got and len(got) == 2
