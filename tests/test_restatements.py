"""What was known at a send: late entries, corrections and deletions, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from rollcall.operators import restatements

SEND, BEFORE, AFTER = dt.date(2024, 1, 16), dt.datetime(2024, 1, 10, 9), dt.datetime(2024, 1, 20, 9)


def test_changes_after_a_send_are_told(spark):
    days = [dt.date(2024, 1, 8 + i) for i in range(5)]
    calendar = spark.createDataFrame([(1, i, d, "") for i, d in enumerate(days)], "sc int, dy int, dt date, ho string")
    codes = spark.createDataFrame([(1, "A", 0, 0)], "sc int, cd string, ad int, del int")
    spells = spark.createDataFrame([(1, sn, days[0], dt.date(2024, 2, 1)) for sn in range(7)], "sc int, sn long, ed date, ld date")
    students = spark.createDataFrame([(1, sn, 100 + sn, days[0]) for sn in range(7)] + [(1, 7, 107, days[0])],
                                     "sc int, sn long, id long, ed date")
    written = [
        (0, 0, "A", 0, BEFORE),                                 # known then and now
        (1, 1, "A", 0, AFTER),                                  # entered late
        (2, 1, "A", 0, BEFORE), (2, 1, "", 0, AFTER),           # corrected to present
        (3, 2, "A", 0, BEFORE), (3, 2, "A", 1, AFTER),          # deleted
        (4, 2, "", 0, BEFORE), (4, 2, "A", 0, BEFORE.replace(hour=12)),  # corrected on the same day
        (5, 3, "A", 0, BEFORE), (5, 3, "A", 0, AFTER),          # written again without a change
        (6, 4, "A", 0, dt.datetime(2024, 1, 16, 23, 59))]       # written late on the day of the send
    attendance = spark.createDataFrame(
        [(1, sn, dy, days[dy], al, *[""] * 7, deleted, at) for sn, dy, al, deleted, at in written],
        "sc int, sn long, dy int, dt date, al string, " + ", ".join(f"a{i} string" for i in range(7)) + ", del int, dts timestamp")
    sends = spark.createDataFrame([(SEND, 1), (days[0] - dt.timedelta(7), 1)], "run_date date, sc int")
    counted = restatements.absences_at_sends(sends, students, spells, calendar, attendance, codes)
    got = {r.sn: (r.absences_then, r.absences_now) for r in counted.collect()}
    assert got == {0: (1, 1), 1: (0, 1), 2: (1, 0), 3: (1, 0), 4: (1, 1), 5: (1, 1), 6: (1, 1)}
    changed = restatements.report_restatements(counted).collect()
    assert {r.sn: (r.run_date, r.band_then, r.band_now) for r in changed} == {
        sn: (SEND, "greenbar", "greenbar") for sn in (1, 2, 3)}
