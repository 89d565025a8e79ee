"""Data-quality audits of the student-information extract.

Each audit points at rows that would change or break the weekly counts:
overlapping spells, undefined or conflicting codes, orphaned marks, repeated
calendar days, competing versions of a student-day, late entry, marks
outside enrolment, unusable e-mail addresses, and stale stored summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import week_start
from rollcall.functions.marks import MARK_COLUMNS, is_mark
from rollcall.functions.text import bad_email
from rollcall.operators.enrollment import current_year, school_days
from rollcall.settings import as_date


def _marks(attendance: DataFrame, *keep) -> DataFrame:
    """Recorded codes of attendance rows, one row per code."""
    return (attendance.select(*keep, F.explode(F.array(*[F.col(c) for c in MARK_COLUMNS])).alias("code"))
            .where(is_mark("code")))


def enrollment_overlap_audit(enrollments: DataFrame, run_date) -> DataFrame:
    """Students whose live current-year spells at one school overlap.

    A spell that starts within the reach of an earlier-sorted spell (and is
    not empty) overlaps it from its own entry date; the earliest such entry
    is the first date covered twice.  Exact repeats overlap each other.
    """
    d = as_date(run_date)
    spells = (enrollments
              .where((F.col("del") == 0) & (F.col("yr") == current_year(enrollments))
                     & F.col("ed").isNotNull())
              .select("sc", "sn", "ed", F.coalesce("ld", F.lit(d)).alias("ld")))
    w = Window.partitionBy("sc", "sn").orderBy("ed", "ld")
    reach = F.max("ld").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spells.withColumn(
        "_overlap_from",
        F.when((reach >= F.col("ed")) & (F.col("ld") >= F.col("ed")), F.col("ed")))
    return (flagged.groupBy("sc", "sn")
            .agg(F.count(F.lit(1)).alias("spells"), F.min("_overlap_from").alias("first_overlap"))
            .where(F.col("first_overlap").isNotNull()))


def unknown_code_audit(attendance: DataFrame, absence_codes: DataFrame,
                       code_map: DataFrame) -> DataFrame:
    """(sc, code) of live marks that the school or the district map does not define."""
    counts = (_marks(attendance.where(F.col("del") == 0), "sc")
              .groupBy("sc", "code").agg(F.count(F.lit(1)).alias("marks")))
    school = (absence_codes.where(F.col("del") == 0)
                     .select("sc", F.col("cd").alias("code")).distinct()
                     .withColumn("_school", F.lit(True)))
    district = (code_map.select(F.col("cd").alias("code")).distinct()
                       .withColumn("_map", F.lit(True)))
    flagged = (counts.join(school, ["sc", "code"], "left").join(district, "code", "left")
               .select("sc", "code", "marks",
                       F.col("_school").isNotNull().alias("in_school_codes"),
                       F.col("_map").isNotNull().alias("in_code_map")))
    return flagged.where(~F.col("in_school_codes") | ~F.col("in_code_map"))


def code_definition_conflicts(absence_codes: DataFrame, code_map: DataFrame) -> DataFrame:
    """Live school definitions whose absence flag differs from the district map's."""
    school = absence_codes.where(F.col("del") == 0).select("sc", "cd", F.col("ad").alias("school_ad"))
    district = code_map.select("cd", F.col("ad").alias("map_ad"))
    differ = (F.col("school_ad").isNull() | F.col("map_ad").isNull()
              | (F.col("school_ad") != F.col("map_ad")))
    return school.join(district, "cd").where(differ).select("sc", "cd", "school_ad", "map_ad").distinct()


def attendance_orphans(attendance: DataFrame, students: DataFrame) -> DataFrame:
    """Per school, live attendance rows (and students) that match no students row."""
    known = students.select("sc", "sn").distinct()
    orphans = attendance.where(F.col("del") == 0).join(known, ["sc", "sn"], "left_anti")
    return (orphans.groupBy("sc")
            .agg(F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct("sn").alias("orphan_students")))


def conflicting_attendance_versions(attendance: DataFrame) -> DataFrame:
    """Student-days with two or more distinct live mark tuples."""
    live = attendance.where(F.col("del") == 0)
    tuples = (live.groupBy("sc", "sn", "dy", *MARK_COLUMNS)
              .agg(F.min("dts").alias("_first"), F.max("dts").alias("_last")))
    return (tuples.groupBy("sc", "sn", "dy")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("_first").alias("first_dts"), F.max("_last").alias("last_dts"))
            .where(F.col("versions") >= 2))


def calendar_duplicate_days(calendar: DataFrame) -> DataFrame:
    """School days (sc, dy) recorded more than once."""
    return (calendar.groupBy("sc", "dy")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("dt").alias("dates"))
            .where(F.col("copies") >= 2))


def mobility_events(enrollments: DataFrame) -> DataFrame:
    """School changes between consecutive current-year spells of a student."""
    spells = (enrollments
              .where((F.col("del") == 0) & (F.col("yr") == current_year(enrollments))
                     & F.col("ed").isNotNull())
              .select("id", "sc", "sn", "ed").distinct())
    w = Window.partitionBy("id").orderBy("ed", "sc", "sn")
    return (spells.withColumn("from_sc", F.lag("sc").over(w))
            .where(F.col("from_sc").isNotNull() & (F.col("from_sc") != F.col("sc")))
            .select("id", "from_sc", F.col("sc").alias("to_sc"), F.col("ed").alias("moved_on")))


def late_entry_audit(attendance: DataFrame, late_days: int = 2) -> DataFrame:
    """Rows, late rows and the largest delay per school and week of the marked date."""
    delay = F.datediff(F.to_date("dts"), F.col("dt"))
    rows = attendance.select("sc", week_start("dt").alias("week_start"), delay.alias("_delay"))
    return (rows.groupBy("sc", "week_start")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_delay") >= late_days, 1)).alias("late_rows"),
                 F.max("_delay").cast("int").alias("max_delay")))


def marks_outside_enrollment(attendance: DataFrame, students: DataFrame, calendar: DataFrame,
                             spells: DataFrame) -> DataFrame:
    """Live marked rows that belong to no student, no school day, or no enrolled day."""
    marked = (attendance.where((F.col("del") == 0)
                               & F.greatest(*[is_mark(c) for c in MARK_COLUMNS]))
              .select("sc", "sn", "dy", "dt"))
    known = students.select("sc", "sn").distinct()
    days = school_days(calendar).select("sc", "dt").distinct()
    no_student = marked.join(known, ["sc", "sn"], "left_anti").withColumn("reason", F.lit("no_student"))
    of_student = marked.join(known, ["sc", "sn"], "left_semi")
    not_school_day = (of_student.join(days, ["sc", "dt"], "left_anti")
                      .withColumn("reason", F.lit("not_school_day")))
    on_school_day = of_student.join(days, ["sc", "dt"], "left_semi")
    sp = spells.select(F.col("sc").alias("_s_sc"), F.col("sn").alias("_s_sn"),
                       F.col("ed").alias("_s_ed"), F.col("ld").alias("_s_ld"))
    not_enrolled = (on_school_day.join(
        sp, (F.col("sc") == sp["_s_sc"]) & (F.col("sn") == sp["_s_sn"])
        & (F.col("dt") >= sp["_s_ed"]) & (F.col("dt") <= sp["_s_ld"]), "left_anti")
        .withColumn("reason", F.lit("not_enrolled")))
    return no_student.unionByName(not_school_day).unionByName(not_enrolled)


def bad_email_audit(contacts_raw: DataFrame, students_raw: DataFrame) -> DataFrame:
    """Live contact and parent e-mail addresses, as stored, that cannot be sent to."""
    con = (contacts_raw.where((F.col("del") == 0) & bad_email("em"))
           .select(F.lit("contacts").alias("source"), F.col("pid").alias("id"), "sq",
                   F.col("em").alias("address")))
    stu = (students_raw.where((F.col("del") == 0) & bad_email("pem"))
           .select(F.lit("students").alias("source"), "id", F.lit(None).cast("int").alias("sq"),
                   F.col("pem").alias("address")))
    return con.unionByName(stu)


def summary_reconciliation(counts: DataFrame, tolerance: int = 2) -> DataFrame:
    """Distinct counts rows whose stored day summaries are missing or off by more
    than ``tolerance`` days."""
    rows = counts.distinct()
    off = (F.col("da").isNull() | F.col("de").isNull()
           | (F.abs(F.col("da") - F.col("num_all_day_abs")) > tolerance)
           | (F.abs(F.col("de") - F.col("num_days_enr")) > tolerance))
    return rows.where(off).select("sc", "sn", "id", "da",
                                  F.col("num_all_day_abs").alias("computed_absent"),
                                  "de", F.col("num_days_enr").alias("computed_enrolled"))
