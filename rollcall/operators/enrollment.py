"""Enrolment spells, school days and the days a student is a member.

The current school year is the largest ``yr`` among live enrolment rows of
the whole district; it is planned as a scalar subquery, so no value passes
through the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import day_label, weekday_index
from rollcall.functions.marks import period_meets
from rollcall.settings import DEFAULT_SETTINGS, ReportSettings, as_date


def current_year(enrollments: DataFrame) -> Column:
    """Scalar subquery: the largest school year among live enrolment rows."""
    return enrollments.where(F.col("del") == 0).agg(F.max("yr")).scalar()


def enrollment_spells(enrollments: DataFrame, run_date) -> DataFrame:
    """Distinct live current-year spells; an open spell ends on ``run_date``.

    Columns sc, id, sn, ed, ld.  Future leave dates are kept; spells without
    an entry date stay with a NULL ``ed``.
    """
    d = as_date(run_date)
    return (enrollments
            .where((F.col("del") == 0) & (F.col("yr") == current_year(enrollments)))
            .select("sc", "id", "sn", "ed", F.coalesce(F.col("ld"), F.lit(d)).alias("ld"))
            .distinct())


def enrollment_envelope(enrollments: DataFrame) -> DataFrame:
    """One envelope per (sc, id, sn) of the current year, deleted rows included.

    ``ed`` is the earliest entry; ``ld`` the latest leave date when every
    spell of the group is closed, else NULL.
    """
    return (enrollments
            .where(F.col("yr") == current_year(enrollments))
            .groupBy("sc", "id", "sn")
            .agg(F.min("ed").alias("ed"),
                 F.when(F.count(F.lit(1)) == F.count("ld"), F.max("ld")).alias("ld")))


def school_days(calendar: DataFrame) -> DataFrame:
    """Calendar rows that are instructional (blank holiday flag); copies kept."""
    return calendar.where(F.col("ho") == F.lit(""))


def enrolled_days(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per spell and school day of its school inside the spell.

    Overlapping spells and repeated calendar rows repeat days.  The calendar
    side has a fixed size per school year and is broadcast after a check.
    """
    days = (school_days(calendar).select(
        F.col("sc").alias("_c_sc"), "dy", "dt"))
    return (spells.join(days, (spells["sc"] == days["_c_sc"])
                        & (days["dt"] >= spells["ed"]) & (days["dt"] <= spells["ld"]))
            .select("sc", "sn", "id", "dy", "dt"))


def merged_spells(spells: DataFrame) -> DataFrame:
    """Overlapping spells of each (sc, sn) merged into disjoint date ranges.

    Spells without an entry date, or leaving before they start, hold no day
    and are dropped.  The window runs per student, so groups stay small.
    """
    valid = spells.where(F.col("ed").isNotNull() & (F.col("ld") >= F.col("ed")))
    w = Window.partitionBy("sc", "sn").orderBy("ed", "ld")
    prev_end = F.max("ld").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = valid.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("ed") > prev_end), 1).otherwise(0))
    grouped = starts.withColumn(
        "_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (grouped.groupBy("sc", "sn", "_grp")
            .agg(F.min("ed").alias("ed"), F.max("ld").alias("ld"))
            .drop("_grp"))


def membership_day_counts(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct school day numbers covered by any spell of each (sc, sn).

    A day number counts once even if the calendar gives it two dates.  The
    calendar is one broadcast array per school, so no row per student and day
    is made, sorted or spilled.
    """
    days = (school_days(calendar).groupBy("sc")
            .agg(F.collect_set(F.struct("dt", "dy")).alias("_days")))
    ranges = (spells.where(F.col("ed").isNotNull() & (F.col("ld") >= F.col("ed"))).groupBy("sc", "sn")
              .agg(F.collect_set(F.struct("ed", "ld")).alias("_in")))
    inside = F.filter("_days", lambda d: F.exists("_in", lambda r: d["dt"].between(r["ed"], r["ld"])))
    return (ranges.join(F.broadcast(days), "sc")
            .select("sc", "sn", F.size(F.array_distinct(inside["dy"])).cast("long").alias("num_days_enr"))
            .where(F.col("num_days_enr") > 0))


def last_school_days(calendar: DataFrame, run_date,
                     settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The latest school days of the reference school up to ``run_date``.

    A repeated calendar row repeats its date and uses a slot; fewer school
    days give fewer rows.
    """
    d = as_date(run_date)
    return (school_days(calendar)
            .where((F.col("sc") == settings.reference_school) & (F.col("dt") <= F.lit(d)))
            .orderBy(F.col("dt").desc())
            .limit(settings.recent_day_count)
            .select("dt"))


def day_slot_labels(calendar: DataFrame, run_date,
                    settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The recent school days numbered oldest first with their grid labels.

    The window sorts at most ``recent_day_count`` rows.
    """
    days = last_school_days(calendar, run_date, settings)
    return (days.withColumn("slot", F.row_number().over(Window.orderBy("dt")))
            .select(F.col("slot").cast("int"), "dt", day_label("dt").alias("label")))


def period_meets_flags(calendar: DataFrame) -> DataFrame:
    """For each calendar row, 'X' for each period 0..6 that meets that day."""
    return calendar.select("sc", "dy", "dt", *[
        period_meets("bl", k).alias(f"d{k}") for k in range(7)])


def send_day_routing(spark: SparkSession, calendar: DataFrame,
                     settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each run date of the reference school's calendar with the schools and layout reported.

    The routing rule is a seven-row lookup, joined by weekday.
    """
    rows = []
    for wd in range(7):
        schools, layout = settings.send_day_routes.get(wd, settings.fallback_route)
        rows.extend((wd, int(sc), layout) for sc in schools)
    routes = F.broadcast(spark.createDataFrame(rows, "weekday int, sc int, layout string"))
    dates = (calendar.where(F.col("sc") == settings.reference_school)
             .select(F.col("dt").alias("run_date")).distinct()
             .withColumn("weekday", weekday_index("run_date")))
    return dates.join(routes, "weekday").select("run_date", "sc", "layout")
