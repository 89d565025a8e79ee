"""A school week worked by hand: counts, median, bars, grid, legend and report order.

Students, marks and calendar are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from rollcall.operators.report import REPORT_COLUMNS
from rollcall.plans import weekly
from rollcall.sources.schemas import SCHEMAS

RUN = "2024-02-20"
FIRST = dt.date(2024, 2, 8)
DAYS = [FIRST, dt.date(2024, 2, 9), *(dt.date(2024, 2, d) for d in (12, 13, 14, 15, 16, 19, 20, 21))]

# Code, title, 0 where it counts as absent, and type.
CODES = [("A", "Absent", 0, 1), ("I", "Illness", 0, 2), ("T", "Tardy", 1, 3), ("N", "Not enrolled", 0, 1),
         ("E", "Excused", 0, 4), ("M", "Medical", 0, 2), ("F", "Field trip", 1, 5), ("S", "Office", 1, 6)]


def _write(spark, folder, name: str, rows: list[dict]) -> None:
    """A table of ``rows``; strings not given are blank and rows are live."""
    schema = SCHEMAS[name]
    blank = lambda f: "" if isinstance(f.dataType, T.StringType) else 0 if f.name == "del" else None
    full = [tuple(row.get(f.name, blank(f)) for f in schema) for row in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("week") / "tables")
    languages = {101: ("1", ""), 102: ("", "3"), 103: ("0", ""), 104: ("0", ""), 105: ("0", "")}
    _write(spark, folder, "students", [
        dict(id=i, sc=16, sn=i - 100, gr=9, cl=cl, hl=hl, ed=FIRST, tg="I" if i == 105 else "")
        for i, (cl, hl) in languages.items()])
    spells = [(i, FIRST, None) for i in (101, 102, 103, 105)]
    spells += [(104, FIRST, dt.date(2024, 2, 13)), (104, dt.date(2024, 2, 12), None)]
    _write(spark, folder, "enrollments", [dict(sc=16, sn=i - 100, id=i, yr=2023, ed=a, ld=b) for i, a, b in spells])
    _write(spark, folder, "calendar", [
        dict(sc=16, dy=n, dt=d, ho="#" if n == 8 else "", bl={4: "135", 5: "246"}.get(n, ""))
        for n, d in enumerate(DAYS, 1)])
    marks = [(102, 4, dict(a1="T", a2="A", a3="A")), (102, 6, dict(al="I")), (102, 8, dict(al="A")),
             *((103, n, dict(al="A")) for n in range(1, 8)), (103, 9, dict(al="N")),
             (104, 3, dict(al="A")), (104, 4, dict(al="E")), (105, 9, dict(al="A"))]
    _write(spark, folder, "attendance", [dict(sc=16, sn=i - 100, dy=n, dt=DAYS[n - 1], **m) for i, n, m in marks])
    _write(spark, folder, "absence_codes", [dict(sc=16, cd=cd, ti=ti, ad=ad) for cd, ti, ad, _ in CODES])
    _write(spark, folder, "code_map", [dict(cd=cd, ti=ti, ad=ad, ty=ty) for cd, ti, ad, ty in CODES])
    return folder


def test_counts(spark, week):
    got = {r.id: (r.num_all_day_abs, r.num_class_abs, r.num_days_enr) for r in weekly.absence_counts(spark, week, RUN).collect()}
    assert got == {101: (0, 0, 8), 102: (1, 2, 8), 103: (7, 6, 8), 104: (4, 2, 8)}


def test_report(spark, week):
    rows = weekly.weekly_report(spark, week, RUN).collect()
    lead = ("id", "cl", "num_all_day_abs", "num_days_avg_miss", "stumiss_width", "avgmiss_width", "abs_graph_bg",
            "codes_used")
    assert [tuple(r[c] for c in lead) for r in rows] == [
        (101, 1, 0, 2, 0, 100, "greenbar", ""),
        (102, 3, 1, 2, 50, 100, "greenbar", "T - Tardy, A - Absent, I - Illness"),
        (104, 0, 4, 2, 100, 50, "yellowbar", "E - Excused"),
        (103, 0, 7, 2, 100, 29, "redbar", "A - Absent, N - Not enrolled")]
    dates = ["Tuesday 2/13", "Wednesday 2/14", "Thursday 2/15", "Friday 2/16", "Tuesday 2/20"]
    absent = ("A - Absent", "redbg")
    cells = {101: {}, 104: {"d1_aL": ("E - Excused", "redbg")},
             102: {"d1_p1": ("T", "yellowbg"), "d1_p2": ("A", "redbg"), "d1_p3": ("A", "redbg"),
                   "d3_aL": ("I - Illness", "greenbg")},
             103: {**{f"d{n}_aL": absent for n in (1, 2, 3, 4)}, "d5_aL": ("N - Not enrolled", "redbg")}}
    for r in rows:
        assert [r[f"d{n}_date"] for n in range(1, 6)] == dates
        filled = {c: (r[c], r[f"{c}_bg"]) for c in REPORT_COLUMNS[11:] if f"{c}_bg" in REPORT_COLUMNS and (r[c] or r[f"{c}_bg"])}
        assert filled == cells[r.id]


def test_outputs_read_back(spark, week, tmp_path):
    summary = lambda run: {r.output_name: tuple(r)[1:] for r in
                           weekly.weekly_outputs(spark, week, run, str(tmp_path)).collect()}
    outputs = ("counts", "report", "report_csv", "preview_csv")
    assert summary(RUN) == dict.fromkeys(outputs, (4, 4, 12))
    # The schools of the next day have no students.
    assert summary("2024-02-21") == dict.fromkeys(outputs, (0, 0, 0))
