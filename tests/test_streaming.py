"""Streaming jobs over attendance split into several files in shuffled order.

Each job must end with the same result as the batch definition, whatever
the batching, and a restart over the same files must change nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from rollcall.plans.catalog import stored_sql
from rollcall.sources.schemas import ABSENCE_CODES, ATTENDANCE
from rollcall.sources.tables import Tables
from rollcall.streaming import attendance as st
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, table_dir

SMALL = table_dir("sf0.001")


@pytest.fixture(scope="module")
def split_source():
    """The attendance table written as five files, later writes first."""
    table = pq.read_table(os.path.join(SMALL, "attendance.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: (-(i * 7919 % 104729), i))
    shuffled = table.take(order)
    folder = tempfile.mkdtemp(prefix="rollcall-stream-src-")
    step = (table.num_rows + 4) // 5
    for k in range(5):
        pq.write_table(shuffled.slice(k * step, step), os.path.join(folder, f"part-{k}.parquet"))
    return folder


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"rollcall-{name}-")


def test_alert_stream_matches_replay(spark, split_source):
    base = _fresh("alerts")
    t = Tables(spark, SMALL)
    got = rows_of_spark(st.absence_alert_stream(spark, split_source, t.absence_codes,
                                                f"{base}/alerts", f"{base}/ck"))
    want = rows_of_duck(duck_for(SMALL), stored_sql("absence_alert_stream"))
    assert_same_rows(got, want, "alert stream")


def _batches(path):
    return sorted(f for f in os.listdir(path) if f.startswith("batch="))


def test_waiting_files_are_one_batch(spark, split_source):
    base = _fresh("batches")
    st.attendance_change_stream(spark, split_source, f"{base}/table", f"{base}/ck")
    assert _batches(f"{base}/table") == ["batch=0"]


def test_daily_counts_take_waiting_files_at_once(spark, split_source):
    base = _fresh("daily-batches")
    st.daily_absence_stream(spark, split_source, Tables(spark, SMALL).absence_codes, f"{base}/cur", f"{base}/ck")
    assert _batches(f"{base}/cur") == ["batch=0"]


def test_alerts_are_emitted_once_and_follow_corrections(spark):
    """Made-up absences: a later file moves one student's alert, withdraws another's and leaves a third as it was."""
    base = _fresh("alert-runs")
    codes = spark.createDataFrame([(1, "A", "Absent", 0, 0)], ABSENCE_CODES)
    at = lambda hour: dt.datetime(2024, 1, 1, hour)

    def arrive(rows):
        full = [(1, sn, dy, dt.date(2024, 1, dy), code, *[None] * 7, 0, at(hour)) for sn, dy, code, hour in rows]
        spark.createDataFrame(full, ATTENDANCE).coalesce(1).write.mode("append").parquet(f"{base}/in")
        found = st.absence_alert_stream(spark, f"{base}/in", codes, f"{base}/kept", f"{base}/ck")
        return {(r.sn, r.threshold): r.reached_at for r in found.collect()}

    first = arrive([(sn, dy, "A", 9 + dy) for sn in (1, 2, 3) for dy in (1, 2, 3)])
    assert first == {(sn, 3): at(12) for sn in (1, 2, 3)}
    # Student 1 was absent on a fourth day, written early; student 2's first day was corrected at the time of the third.
    second = arrive([(1, 4, "A", 8), (2, 1, "P", 12)])
    assert second == {(1, 3): at(11), (3, 3): at(12)}
    emitted = spark.read.parquet(f"{base}/kept/alerts/batch=1").collect()
    assert {(r.sn, r.reached_at) for r in emitted} == {(1, at(11)), (2, None)}
    assert arrive([(3, 9, "P", 13)]) == second and _batches(f"{base}/kept/alerts") == ["batch=0", "batch=1"]
