"""Absences as they were known at each weekly send, against what is known now.

Attendance is written late and corrected later, so a message can turn out wrong.
Each written version of a student-day holds from the day it was written until
the next one was; with these intervals one pass over the attendance rows tells
for every send what was known then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.comparison import absence_band
from rollcall.functions.marks import MARK_COLUMNS
from rollcall.operators.current import ATTENDANCE_KEY
from rollcall.operators.enrollment import merged_spells, school_days
from rollcall.operators.report import exact_median
from rollcall.operators.trends import absent_code_definitions, membership_days
from rollcall.settings import DEFAULT_SETTINGS, ReportSettings


def known_versions(attendance: DataFrame) -> DataFrame:
    """Attendance rows with the days ``known_from`` and, exclusive, ``known_until`` on which each one held.

    Of rows written on one day only the last one is kept, chosen as for the current table; a deletion is a
    version too.  The latest version has a null ``known_until``.
    """
    written = F.to_date("dts")
    # The order of versions backwards: the row that holds comes last.
    order = [F.col("dts").asc(), F.col("del").desc(), *(F.col(c).desc_nulls_first() for c in MARK_COLUMNS),
             F.col("dt").desc_nulls_first()]
    following = F.lead(written).over(Window.partitionBy(*ATTENDANCE_KEY).orderBy(*order))
    return (attendance.withColumn("known_from", written).withColumn("known_until", following)
            .where(F.col("known_until").isNull() | (F.col("known_until") > F.col("known_from"))))


def _absent_intervals(attendance: DataFrame, calendar: DataFrame, spells: DataFrame, absence_codes: DataFrame,
                      settings: ReportSettings) -> DataFrame:
    """(sc, sn, absent): for each student the intervals (dy, dt, known_from, known_until) of absent membership days."""
    codes = absent_code_definitions(absence_codes, settings)
    absent = (known_versions(attendance).where(F.col("del") == 0).join(codes, ["sc", "al"], "left_semi")
              .select("sc", "sn", "dy", "known_from", "known_until"))
    days = school_days(calendar).select("sc", "dy", "dt").distinct()
    ranges = merged_spells(spells).select(F.col("sc").alias("_sc"), F.col("sn").alias("_sn"), "ed", "ld")
    met = absent.join(days, ["sc", "dy"])
    return (met.join(ranges, (met["sc"] == ranges["_sc"]) & (met["sn"] == ranges["_sn"]) & met["dt"].between(ranges["ed"], ranges["ld"]))
            .groupBy("sc", "sn").agg(F.collect_list(F.struct("dy", "dt", "known_from", "known_until")).alias("absent")))


def absences_at_sends(sends: DataFrame, students: DataFrame, spells: DataFrame, calendar: DataFrame,
                      attendance: DataFrame, absence_codes: DataFrame,
                      settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(run_date, sc, sn, id, absences_then, absences_now) of each student in each of ``sends`` (run_date, sc).

    ``students`` are reportable from their entry date on, and in a send once they have had a school day.
    """
    begun = membership_days(spells, calendar).groupBy("sc", "sn").agg(F.min("dt").alias("_first"))
    since = (students.groupBy("sc", "sn", "id").agg(F.min("ed").alias("_entered")).join(begun, ["sc", "sn"])
             .select("sc", "sn", "id", F.greatest("_entered", "_first").alias("_since")))
    known = _absent_intervals(attendance, calendar, spells, absence_codes, settings)
    day = F.col("run_date")

    def absences(holds) -> Column:
        """Absent day numbers up to the send, by the versions that ``holds`` accepts."""
        chosen = F.filter("absent", lambda x: (x["dt"] <= day) & holds(x))
        return F.coalesce(F.size(F.array_distinct(F.transform(chosen, lambda x: x["dy"]))), F.lit(0)).cast("long")

    latest = lambda x: x["known_until"].isNull()
    then = lambda x: (x["known_from"] <= day) & (x["known_until"].isNull() | (x["known_until"] > day))
    return (since.join(known, ["sc", "sn"], "left").join(sends, "sc").where(F.col("_since") <= day)
            .withColumn("absent", F.coalesce("absent", F.array()))
            .select("run_date", "sc", "sn", "id", absences(then).alias("absences_then"), absences(latest).alias("absences_now")))


def report_restatements(counted: DataFrame) -> DataFrame:
    """The rows of ``absences_at_sends`` whose absences or colour bands have changed since, with both bands.

    A band compares a student with the median of all students of its run date, which may have changed too.
    """
    out = counted
    for at in ("then", "now"):
        median = exact_median(counted, f"absences_{at}", ("run_date",), f"_median_{at}").drop("n_rows")
        out = out.join(median, "run_date").withColumn(f"band_{at}", absence_band(f"absences_{at}", f"_median_{at}"))
    return (out.where("absences_then <> absences_now OR band_then <> band_now")
            .select("run_date", "sc", "sn", "id", "absences_then", "absences_now", "band_then", "band_now"))
