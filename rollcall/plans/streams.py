"""Streaming jobs over an extract folder.

Each function streams the folder's attendance files through its job until
every available file is processed, keeping its checkpoint and result table
under the session's shared checkpoint folder (one subfolder per extract and
job), and returns the result table.  Running a job again on the same files
finds nothing new and leaves its table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.sinks import store_for
from rollcall.settings import DEFAULT_COHORT, DEFAULT_RUN_DATE
from rollcall.sources.tables import Tables
from rollcall.streaming import attendance as st


def attendance_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current student-day table maintained from streamed attendance writes."""
    return st.attendance_change_stream(
        spark, st.stream_source(tables_dir),
        store_for(spark, tables_dir, "stream_attendance_current"),
        store_for(spark, tables_dir, "stream_attendance_current.checkpoint"))


def daily_absence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent students per school and date, kept current from streamed writes."""
    t = Tables(spark, tables_dir)
    return st.daily_absence_stream(
        spark, st.stream_source(tables_dir), t.absence_codes,
        store_for(spark, tables_dir, "stream_daily_current"),
        store_for(spark, tables_dir, "stream_daily_absence.checkpoint"))


def absence_counts_stream(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                          schools=DEFAULT_COHORT) -> DataFrame:
    """Year-to-date absence counts maintained from streamed attendance rows."""
    t = Tables(spark, tables_dir)
    return st.absence_counts_stream(
        spark, st.stream_source(tables_dir), t.students, t.enrollments, t.calendar,
        t.absence_codes, run_date, schools,
        store_for(spark, tables_dir, "stream_absence_marks"),
        store_for(spark, tables_dir, "stream_absence_marks.checkpoint"))


def absence_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First times each student's absent days reached 3, 5 and 10."""
    t = Tables(spark, tables_dir)
    return st.absence_alert_stream(
        spark, st.stream_source(tables_dir), t.absence_codes,
        store_for(spark, tables_dir, "stream_alerts"),
        store_for(spark, tables_dir, "stream_alerts.checkpoint"))
