"""Year-to-date absence counts and the marks behind the weekly grid.

The counts follow the district's definition: a day counts for a student
when it is a school day of the student's school inside one of the student's
current-year spells.  Every live mark on such a day is weighed by the
school's code definitions; overlapping spells, repeated calendar rows and
repeated students rows multiply marks, while the enrolled-day count stays a
count of distinct days.

Rather than expanding every student over every school day (the largest fact
in the district), counts are assembled from three student-keyed parts that
share one partitioning on (sc, sn):

* enrolled days from merged spell ranges against the broadcast calendar,
* the few absent marks joined to the spells that cover them,
* the number of qualifying students rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.marks import period_counts, period_meets
from rollcall.operators.enrollment import (enrollment_envelope, enrollment_spells,
                                           last_school_days, membership_day_counts,
                                           school_days)
from rollcall.operators.roster import active_students, mailable_students
from rollcall.settings import DEFAULT_SETTINGS, ReportSettings, as_date

COUNT_COLUMNS = ("id", "gr", "ln", "fn", "sn", "sc", "cl", "num_all_day_abs",
                 "num_class_abs", "num_days_enr", "da", "de", "dp")

DETAIL_COLUMNS = ("sc", "id", "dt", "al", "a0", "d0", "a1", "d1", "a2", "d2", "a3", "d3",
                  "a4", "d4", "a5", "d5", "a6", "d6")


def attendance_marks_long(attendance: DataFrame) -> DataFrame:
    """Live attendance rows as one row per recorded mark: the all-day mark as
    period 'AL' and periods 1..6 as '1'..'6'.  Blank codes stay; a0 is not used.
    """
    live = attendance.where(F.col("del") == 0).select(
        "sc", "sn", "dy", "dt",
        F.col("al").alias("AL"), *[F.col(f"a{p}").alias(str(p)) for p in range(1, 7)])
    return (live.unpivot(["sc", "sn", "dy", "dt"], ["AL", "1", "2", "3", "4", "5", "6"],
                         "period", "code")
            .where(F.col("code").isNotNull()))


def _in(schools) -> Column:
    return F.lit(True) if schools is None else F.col("sc").isin(*schools)


def weighted_marks(attendance: DataFrame, calendar: DataFrame, absence_codes: DataFrame,
                   schools=None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Marks on school days that count as all-day or class absences.

    Each mark meets every matching code definition of its school (deleted
    ones included) and every calendar row of its date; only rows that count
    for something are kept, so the result holds absences, not attendance.
    """
    marks = attendance_marks_long(attendance.where(_in(schools)))
    codes = (absence_codes.where(_in(schools)).select(
        F.col("sc").alias("_a_sc"), F.col("cd"), F.col("ad")))
    days = (school_days(calendar).where(_in(schools)).select(
        F.col("sc").alias("_c_sc"), F.col("dt").alias("_c_dt"), "bl"))
    absent_code = (F.col("ad") == 0)
    all_day = ((F.col("period") == F.lit("AL")) & absent_code
               & ~F.col("cd").isin(*settings.all_day_excluded_codes))
    in_class = (absent_code & ~F.col("cd").isin(*settings.class_excluded_codes)
                & period_counts("bl", "period"))
    return (marks
            .join(codes, (marks["sc"] == codes["_a_sc"]) & (marks["code"] == codes["cd"]))
            .join(days, (marks["sc"] == days["_c_sc"]) & (marks["dt"] == days["_c_dt"]))
            .select("sc", "sn", "dt", "period", "code",
                    F.coalesce(all_day, F.lit(False)).cast("long").alias("w_all"),
                    F.coalesce(in_class, F.lit(False)).cast("long").alias("w_class"))
            .where((F.col("w_all") > 0) | (F.col("w_class") > 0)))


def weighted_days(attendance: DataFrame, calendar: DataFrame, absence_codes: DataFrame,
                  schools=None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(sc, sn, dt, w_all, w_class): the sums of ``weighted_marks`` for each live attendance row that counts.

    Definitions of a school's codes and meetings of its days are counted first, so marks are weighed in
    their row, and a day of a student is one row however many marks it has.
    """
    counts = lambda excluded: F.count_if((F.col("ad") == 0) & ~F.col("cd").isin(*excluded))
    codes = (absence_codes.where(_in(schools) & F.col("cd").isNotNull()).groupBy("sc", "cd")
             .agg(counts(settings.all_day_excluded_codes).alias("all"), counts(settings.class_excluded_codes).alias("class"))
             .where((F.col("all") > 0) | (F.col("class") > 0)).groupBy("sc").agg(F.map_from_entries(F.collect_list(F.struct("cd", F.struct("all", "class")))).alias("_codes")))
    periods = {"AL": "al"} | {str(p): f"a{p}" for p in range(1, 7)}
    days = (school_days(calendar).where(_in(schools)).groupBy("sc", "dt")
            .agg(F.count(F.lit(1)).alias("_days"),
                 *(F.count_if(period_counts("bl", F.lit(p))).alias(f"_meets_{c}") for p, c in periods.items())))
    weight = lambda c, kind: F.coalesce(F.try_element_at("_codes", F.col(c))[kind], F.lit(0))
    return (attendance.where(_in(schools) & (F.col("del") == 0)).join(F.broadcast(codes), "sc").join(F.broadcast(days), ["sc", "dt"])
            .select("sc", "sn", "dt", (weight("al", "all") * F.col("_days")).alias("w_all"),
                    sum(weight(c, "class") * F.col(f"_meets_{c}") for c in periods.values()).alias("w_class"))
            .where((F.col("w_all") > 0) | (F.col("w_class") > 0)))


def covered_marks(spells: DataFrame, marks: DataFrame) -> DataFrame:
    """Each weighted mark once per spell of its student that covers its date.

    Spells that differ only in the permanent id are one spell: marks belong to school and student
    number, and must not count once for each id.
    """
    sp = spells.select(F.col("sc").alias("_s_sc"), F.col("sn").alias("_s_sn"),
                       F.col("ed").alias("_s_ed"), F.col("ld").alias("_s_ld")).distinct()
    return (marks.join(sp, (marks["sc"] == sp["_s_sc"]) & (marks["sn"] == sp["_s_sn"])
                       & (marks["dt"] >= sp["_s_ed"]) & (marks["dt"] <= sp["_s_ld"]))
            .drop("_s_sc", "_s_sn", "_s_ed", "_s_ld"))


def _student_copies(students: DataFrame, schools, settings: ReportSettings) -> DataFrame:
    """Number of students rows of each (sc, sn) that the counts include."""
    return (mailable_students(students, settings).where(_in(schools))
            .groupBy("sc", "sn").agg(F.count(F.lit(1)).alias("_copies")))


def student_counts(students: DataFrame, enrollments: DataFrame, calendar: DataFrame,
                   attendance: DataFrame, absence_codes: DataFrame, run_date, schools=None,
                   settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (sc, sn) with at least one enrolled school day and a counted students
    row: num_all_day_abs, num_class_abs and num_days_enr.
    """
    spells = enrollment_spells(enrollments, run_date).where(_in(schools))
    days = membership_day_counts(spells, calendar)
    covered = covered_marks(spells, weighted_days(attendance, calendar, absence_codes, schools, settings))
    absences = (covered.groupBy("sc", "sn")
                .agg(F.sum("w_all").alias("_all"), F.sum("w_class").alias("_class")))
    copies = _student_copies(students, schools, settings)
    return (days.join(copies, ["sc", "sn"])
            .join(absences, ["sc", "sn"], "left")
            .select("sc", "sn",
                    (F.coalesce(F.col("_all"), F.lit(0)) * F.col("_copies")).alias("num_all_day_abs"),
                    (F.coalesce(F.col("_class"), F.lit(0)) * F.col("_copies")).alias("num_class_abs"),
                    F.col("num_days_enr").cast("long")))


def absence_counts(students: DataFrame, enrollments: DataFrame, calendar: DataFrame,
                   attendance: DataFrame, absence_codes: DataFrame, run_date, schools,
                   settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Year-to-date counts for each reportable students row of the cohort.

    One row per active students row of ``schools`` whose (sc, sn) has counted
    days; repeated rows stay.  ``cl`` falls back to the home language when the
    correspondence language is NULL or blank.
    """
    counts = student_counts(students, enrollments, calendar, attendance, absence_codes,
                            run_date, schools, settings)
    act = active_students(students, run_date, settings).where(_in(schools))
    cl = F.when(F.col("cl").isNotNull() & (F.col("cl") != F.lit("")), F.col("cl")).otherwise(F.col("hl"))
    return (act.join(counts, ["sc", "sn"])
            .withColumn("cl", cl)
            .select(*COUNT_COLUMNS))


def class_absences_by_period(students: DataFrame, enrollments: DataFrame, calendar: DataFrame,
                             attendance: DataFrame, absence_codes: DataFrame, run_date,
                             settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Class absences of each student split by period, over every school."""
    spells = enrollment_spells(enrollments, run_date)
    covered = covered_marks(spells, weighted_marks(attendance, calendar, absence_codes,
                                                    None, settings).where(F.col("w_class") > 0))
    per_period = covered.groupBy("sc", "sn", "period").agg(F.sum("w_class").alias("_n"))
    copies = _student_copies(students, None, settings)
    return (per_period.join(copies, ["sc", "sn"])
            .select("sc", "sn", "period", (F.col("_n") * F.col("_copies")).alias("class_absences"))
            .where(F.col("class_absences") > 0))


def attendance_details(students: DataFrame, enrollments: DataFrame, calendar: DataFrame,
                       attendance: DataFrame, absence_codes: DataFrame, run_date, schools,
                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Marks of every cohort students row on each of the recent school days.

    Deliberately looser than the counts: any status, deleted students,
    deleted spells and marks, and the school's own holidays are included.
    A student appears on a day when an envelope of its (sc, sn) started on or
    before that day; the day must not be after the run date.
    """
    d = as_date(run_date)
    recent = last_school_days(calendar, run_date, settings).distinct()
    days = (calendar.where(_in(schools))
                   .join(F.broadcast(recent), "dt", "left_semi")
                   .select(F.col("sc").alias("_c_sc"), "dy", "dt", "bl"))
    stu = students.where(_in(schools)).select("sc", "sn", "id")
    env = enrollment_envelope(enrollments).where(_in(schools)).select(
        F.col("sc").alias("_e_sc"), F.col("sn").alias("_e_sn"), F.col("ed").alias("_e_ed"))
    att = (attendance.where(_in(schools))
           .join(days.select(F.col("_c_sc").alias("sc"), "dy"), ["sc", "dy"], "left_semi")
           .select(F.col("sc").alias("_t_sc"), F.col("sn").alias("_t_sn"),
                   F.col("dy").alias("_t_dy"), "al", "a0", "a1", "a2", "a3", "a4", "a5", "a6"))
    codes = (absence_codes.where(_in(schools)).select(
        F.col("sc").alias("_a_sc"), F.col("cd").alias("_a_cd")))
    rows = (stu.join(days, stu["sc"] == days["_c_sc"])
            .join(env, (F.col("sc") == env["_e_sc"]) & (F.col("sn") == env["_e_sn"])
                  & (env["_e_ed"] <= F.col("dt")) & (F.col("dt") <= F.lit(d)))
            .join(att, (F.col("sc") == att["_t_sc"]) & (F.col("sn") == att["_t_sn"])
                  & (F.col("dy") == att["_t_dy"]), "left")
            .join(codes, (F.col("al") == codes["_a_cd"]) & (att["_t_sc"] == codes["_a_sc"]), "left"))
    flags = {f"d{k}": period_meets("bl", k) for k in range(7)}
    return rows.select("sc", "id", "dt", *[
        flags[c].alias(c) if c in flags else F.col(c) for c in DETAIL_COLUMNS[3:]])


def code_titles(absence_codes: DataFrame, schools) -> DataFrame:
    """Distinct live (code, title) pairs defined at the cohort's schools."""
    return (absence_codes.where(_in(schools) & (F.col("del") == 0))
            .select("cd", "ti").distinct())
