"""Attendance analytics over the current student-day table.

An *absent day* is a current student-day whose all-day code is defined at
the student's school (live definition) as counting absent, other than
'not enrolled'.  A *membership day* of a student is a distinct school day
(``dy``) of its school inside one of its current-year spells.

Student-level work is keyed by (sc, sn) and runs in per-student groups;
school-level results are aggregated with partial (map-side) aggregation, so
one large school never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import week_start, weekday_index, weekday_name
from rollcall.functions.marks import MARK_COLUMNS, PERIOD_COLUMNS, is_mark
from rollcall.operators.enrollment import membership_day_counts, merged_spells, school_days
from rollcall.settings import DEFAULT_SETTINGS, ReportSettings, as_date


def absent_code_definitions(absence_codes: DataFrame,
                            settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Live (sc, code) pairs that count as an absent day."""
    return (absence_codes
            .where((F.col("del") == 0) & (F.col("ad") == 0)
                   & ~F.col("cd").isin(*settings.all_day_excluded_codes))
            .select("sc", F.col("cd").alias("al")).distinct())


def absent_days(current: DataFrame, absence_codes: DataFrame,
                settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current student-days (sc, sn, dy, dt) that are absent days."""
    defs = absent_code_definitions(absence_codes, settings)
    return current.join(defs, ["sc", "al"], "left_semi").select("sc", "sn", "dy", "dt")


def distinct_school_days(calendar: DataFrame) -> DataFrame:
    """(sc, dy, dt) of instructional days, copies removed."""
    return school_days(calendar).select("sc", "dy", "dt").distinct()


def day_numbers() -> Column:
    """Number of distinct school days in a group of a student's rows, which may hold a day on two dates."""
    return F.size(F.collect_set("dy")).cast("long")


def membership_days(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct (sc, sn, dy, dt) membership days.

    Spells are merged first, so every day appears once per student without
    a distinct over the expanded rows.
    """
    days = distinct_school_days(calendar).withColumnRenamed("sc", "_c_sc")
    ranges = merged_spells(spells)
    return (ranges.join(days, (ranges["sc"] == days["_c_sc"])
                        & (days["dt"] >= ranges["ed"]) & (days["dt"] <= ranges["ld"]))
            .select("sc", "sn", "dy", "dt"))


def absent_membership_days(spells: DataFrame, calendar: DataFrame, absent: DataFrame) -> DataFrame:
    """Absent days that are membership days: (sc, sn, dy, dt) with the calendar date.

    Only absent days are joined to the spells, so the work follows the
    number of absences, not the number of enrolled days.
    """
    days = (distinct_school_days(calendar).select(
        F.col("sc").alias("_c_sc"), F.col("dy").alias("_c_dy"), F.col("dt").alias("_c_dt")))
    on_days = (absent.join(days, (absent["sc"] == days["_c_sc"]) & (absent["dy"] == days["_c_dy"]))
               .select("sc", "sn", "dy", F.col("_c_dt").alias("dt")).distinct())
    ranges = merged_spells(spells).select(F.col("sc").alias("_s_sc"), F.col("sn").alias("_s_sn"),
                                          F.col("ed").alias("_s_ed"), F.col("ld").alias("_s_ld"))
    return (on_days.join(ranges, (on_days["sc"] == ranges["_s_sc"]) & (on_days["sn"] == ranges["_s_sn"])
                         & (on_days["dt"] >= ranges["_s_ed"]) & (on_days["dt"] <= ranges["_s_ld"]))
            .select("sc", "sn", "dy", "dt"))


def chronic_absence_rate(active: DataFrame, spells: DataFrame, calendar: DataFrame,
                         absent: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (sc, gr): students with membership days, chronic ones, and their share."""
    days = membership_day_counts(spells, calendar)
    missed = (absent_membership_days(spells, calendar, absent)
              .groupBy("sc", "sn").agg(day_numbers().alias("_absent")))
    per_student = (active.select("sc", "sn", "gr").distinct()
                   .join(days, ["sc", "sn"])
                   .join(missed, ["sc", "sn"], "left")
                   .withColumn("_absent", F.coalesce("_absent", F.lit(0))))
    chronic = F.col("_absent") >= F.lit(settings.chronic_share) * F.col("num_days_enr")
    return (per_student.groupBy("sc", "gr")
            .agg(F.count(F.lit(1)).alias("students"),
                 F.count(F.when(chronic, 1)).alias("chronic"))
            .withColumn("rate", F.col("chronic") / F.col("students")))


def school_daily_attendance_rate(spells: DataFrame, calendar: DataFrame,
                                 absent: DataFrame) -> DataFrame:
    """Per school day: enrolled students, absent ones and the attendance rate.

    Enrolled students per day come from merged spell ranges expanded against
    the broadcast calendar and counted with partial aggregation, so only one
    row per school day leaves each task.
    """
    # Two day numbers may share a date, on which a student is still one student.
    dates = calendar.where(F.col("ho") == F.lit("")).groupBy("sc", "dt", "ho").agg(F.min("dy").alias("dy"))
    enrolled = (membership_days(spells, dates)
                .groupBy("sc", "dt").agg(F.count(F.lit(1)).alias("enrolled")))
    missing = (absent_membership_days(spells, calendar, absent)
               .groupBy("sc", "dt").agg(F.countDistinct("sn").alias("absent")))
    return (enrolled.join(missing, ["sc", "dt"], "left")
            .select("sc", "dt", "enrolled",
                    F.coalesce("absent", F.lit(0)).cast("long").alias("absent"))
            .where(F.col("enrolled") > 0)
            .withColumn("attendance_rate", F.lit(1.0) - F.col("absent") / F.col("enrolled")))


def abnormal_absence_days(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """School days whose absent count lies ``threshold`` deviations from the
    mean of the same school and weekday (population deviation)."""
    w = Window.partitionBy("sc", "_wd")
    stats = (daily.withColumn("_wd", weekday_index("dt"))
             .withColumn("_mean", F.avg("absent").over(w))
             .withColumn("_sd", F.stddev_pop("absent").over(w)))
    return (stats.where(F.col("_sd") > 0)
            .withColumn("z", (F.col("absent") - F.col("_mean")) / F.col("_sd"))
            .where(F.abs(F.col("z")) >= threshold)
            .select("sc", "dt", "absent", "z"))


def period_absence_heatmap(current: DataFrame, absence_codes: DataFrame, run_date) -> DataFrame:
    """Absent period marks by school, weekday name and period 1..6, up to the run date."""
    d = as_date(run_date)
    defs = (absence_codes.where((F.col("del") == 0) & (F.col("ad") == 0))
                   .select("sc", F.col("cd").alias("code")).distinct())
    marks = (current.where(F.col("dt") <= F.lit(d))
             .select("sc", "dt", F.inline(F.array(*[
                 F.struct(F.lit(p).alias("period"), F.col(c).alias("code"))
                 for p, c in enumerate(PERIOD_COLUMNS, start=1)]))))
    return (marks.join(defs, ["sc", "code"], "left_semi")
            .groupBy("sc", weekday_name("dt").alias("weekday"), "period")
            .agg(F.count(F.lit(1)).alias("absences")))


def _all_marks(current: DataFrame, *keep) -> DataFrame:
    return current.select(*keep, F.explode(F.array(*[F.col(c) for c in MARK_COLUMNS])).alias("code"))


def code_usage_by_week(current: DataFrame) -> DataFrame:
    """Marks and distinct students per school, week and code."""
    marks = _all_marks(current, "sc", "sn", "dt").where(is_mark("code"))
    return (marks.groupBy("sc", week_start("dt").alias("week_start"), "code")
            .agg(F.count(F.lit(1)).alias("marks"), F.countDistinct("sn").alias("students")))


def tardy_counts(current: DataFrame, run_date, tardy_code: str = "T") -> DataFrame:
    """Tardy days (rows with a tardy mark) and tardy marks per student."""
    d = as_date(run_date)
    n = sum(F.coalesce((F.col(c) == F.lit(tardy_code)).cast("int"), F.lit(0)) for c in MARK_COLUMNS)
    per_day = current.where(F.col("dt") <= F.lit(d)).select("sc", "sn", n.alias("_n"))
    return (per_day.where(F.col("_n") > 0)
            .groupBy("sc", "sn")
            .agg(F.count(F.lit(1)).alias("tardy_days"), F.sum("_n").cast("long").alias("tardy_marks")))


def _indexed_school_days(calendar: DataFrame) -> DataFrame:
    """Distinct school dates of each school numbered 1, 2, ... in date order.

    The window runs over one school's calendar, a fixed number of rows.
    """
    dates = school_days(calendar).select("sc", "dt").distinct()
    return dates.withColumn("idx", F.row_number().over(Window.partitionBy("sc").orderBy("dt")))


def _absent_school_days(absent: DataFrame, calendar: DataFrame) -> DataFrame:
    idx = _indexed_school_days(calendar)
    return absent.select("sc", "sn", "dt").distinct().join(idx, ["sc", "dt"])


def absence_streaks(absent: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each student's longest run of consecutive absent school days, earliest first on ties."""
    days = _absent_school_days(absent, calendar)
    w = Window.partitionBy("sc", "sn").orderBy("idx")
    runs = (days.withColumn("_grp", F.col("idx") - F.row_number().over(w))
            .groupBy("sc", "sn", "_grp")
            .agg(F.count(F.lit(1)).cast("int").alias("longest_streak"),
                 F.min("dt").alias("streak_start"), F.max("dt").alias("streak_end")))
    best = Window.partitionBy("sc", "sn").orderBy(F.col("longest_streak").desc(), F.col("streak_start"))
    return (runs.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
            .select("sc", "sn", "longest_streak", "streak_start", "streak_end"))


def current_absence_streak(active: DataFrame, absent: DataFrame, calendar: DataFrame,
                           run_date, min_days: int = 3) -> DataFrame:
    """Reportable students absent on each of their school's latest ``min_days`` or
    more school days up to the run date, with the length of that run."""
    d = as_date(run_date)
    idx = _indexed_school_days(calendar)
    latest = (idx.where(F.col("dt") <= F.lit(d)).groupBy("sc")
                     .agg(F.max("idx").alias("_last")))
    days = _absent_school_days(absent, calendar).join(latest, "sc").where(F.col("idx") <= F.col("_last"))
    w = Window.partitionBy("sc", "sn").orderBy("idx")
    runs = (days.withColumn("_grp", F.col("idx") - F.row_number().over(w))
            .groupBy("sc", "sn", "_grp")
            .agg(F.max("idx").alias("_end"), F.max("_last").alias("_last"),
                 F.count(F.lit(1)).cast("int").alias("streak_days"))
            .where(F.col("_end") == F.col("_last"))
            .select("sc", "sn", "streak_days"))
    students = active.select("sc", "sn", "id").distinct()
    return (students.join(runs, ["sc", "sn"])
            .where(F.col("streak_days") >= min_days)
            .select("sc", "sn", "id", "streak_days"))


def absence_trend_weekly(active: DataFrame, spells: DataFrame, calendar: DataFrame,
                         absent: DataFrame) -> DataFrame:
    """Membership days and absent days per reportable student and week."""
    keys = active.select("sc", "sn").distinct()
    mine = spells.join(keys, ["sc", "sn"], "left_semi")
    days = (membership_days(mine, calendar)
            .groupBy("sc", "sn", week_start("dt").alias("week_start"))
            .agg(day_numbers().alias("days")))
    missed = (absent_membership_days(mine, calendar, absent)
              .groupBy("sc", "sn", week_start("dt").alias("week_start"))
              .agg(day_numbers().alias("absent_days")))
    return (days.join(missed, ["sc", "sn", "week_start"], "left")
            .select("sc", "sn", "week_start", "days",
                    F.coalesce("absent_days", F.lit(0)).cast("long").alias("absent_days")))
