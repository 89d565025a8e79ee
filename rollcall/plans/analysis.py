"""Attendance analytics, audits and current-state jobs over an extract folder.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns a DataFrame.  Jobs that keep a table on storage (the current
student-day and contact tables) write it under the session's shared
checkpoint folder, in a subfolder named after the extract, and return the
stored table's current rows.
"""

from __future__ import annotations

import datetime as _dt
import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import weekday_index
from rollcall.operators import absences as abs_ops
from rollcall.operators import audits as aud_ops
from rollcall.operators import current as cur_ops
from rollcall.operators import effects as eff_ops
from rollcall.operators import enrollment as enr_ops
from rollcall.operators import forecasting as fc_ops
from rollcall.operators import histories as his_ops
from rollcall.operators import households as hh_ops
from rollcall.operators import masking
from rollcall.operators import outbreaks as out_ops
from rollcall.operators import report as rep_ops
from rollcall.operators import research
from rollcall.operators import restatements as rst_ops
from rollcall.operators import roster as ros_ops
from rollcall.operators import sketches as sk_ops
from rollcall.operators import skipping as skp_ops
from rollcall.operators import trends as tr_ops
from rollcall.operators import worklist as wl_ops
from rollcall.settings import DEFAULT_RUN_DATE, DEFAULT_SETTINGS, REPORTABLE_SCHOOLS
from rollcall.sources import load_audit as load_ops
from rollcall.sources.sinks import store_for
from rollcall.sources.schemas import DIMENSION_TABLES
from rollcall.sources.tables import Tables, shared_dir, table_path

S = DEFAULT_SETTINGS


def _current(t: Tables) -> DataFrame:
    return cur_ops.attendance_current(t.attendance)


def _absent(t: Tables) -> DataFrame:
    return tr_ops.absent_days(_current(t), t.absence_codes, S)


def _all_counts(t: Tables, run_date) -> DataFrame:
    return abs_ops.absence_counts(t.students, t.enrollments, t.calendar, t.attendance,
                                  t.absence_codes, run_date, REPORTABLE_SCHOOLS, S)


def attendance_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the extract into the current student-day table and return its live rows."""
    t = Tables(spark, tables_dir)
    stored = cur_ops.upsert_attendance(spark, t.attendance, store_for(spark, tables_dir, "attendance_current"))
    return cur_ops.current_view(stored, cur_ops.ATTENDANCE_CURRENT_COLUMNS)


def contacts_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the contacts extract into the current contacts table and return its live rows."""
    t = Tables(spark, tables_dir)
    stored = cur_ops.upsert_contacts(spark, t.contacts, store_for(spark, tables_dir, "contacts_current"))
    return cur_ops.current_view(stored, cur_ops.CONTACTS_CURRENT_COLUMNS)


def chronic_absence_rate(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Share of reportable students per school and grade missing 10% or more of their days."""
    t = Tables(spark, tables_dir)
    active = ros_ops.active_students(t.students, run_date, S)
    spells = enr_ops.enrollment_spells(t.enrollments, run_date)
    return tr_ops.chronic_absence_rate(active, spells, t.calendar, _absent(t), S)


def school_daily_attendance_rate(spark: SparkSession, tables_dir: str,
                                 run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per school day: enrolled, absent and the attendance rate."""
    t = Tables(spark, tables_dir)
    spells = enr_ops.enrollment_spells(t.enrollments, run_date)
    return tr_ops.school_daily_attendance_rate(spells, t.calendar, _absent(t))


def abnormal_absence_days(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """School days with an unusual number of absent students for their weekday."""
    return tr_ops.abnormal_absence_days(school_daily_attendance_rate(spark, tables_dir, run_date))


def period_absence_heatmap(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Absent period marks by school, weekday and period."""
    t = Tables(spark, tables_dir)
    return tr_ops.period_absence_heatmap(_current(t), t.absence_codes, run_date)


def code_usage_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly marks and students per school and code."""
    return tr_ops.code_usage_by_week(_current(Tables(spark, tables_dir)))


def tardy_counts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Year-to-date tardy days and marks per student."""
    return tr_ops.tardy_counts(_current(Tables(spark, tables_dir)), run_date)


def absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's longest run of absent school days."""
    t = Tables(spark, tables_dir)
    return tr_ops.absence_streaks(_absent(t), t.calendar)


def current_absence_streak(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                           min_days: int = 3) -> DataFrame:
    """Reportable students absent on each of their school's latest school days."""
    t = Tables(spark, tables_dir)
    active = ros_ops.active_students(t.students, run_date, S)
    return tr_ops.current_absence_streak(active, _absent(t), t.calendar, run_date, min_days)


def absence_trend_weekly(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Weekly membership and absent days per reportable student."""
    t = Tables(spark, tables_dir)
    active = ros_ops.active_students(t.students, run_date, S)
    spells = enr_ops.enrollment_spells(t.enrollments, run_date)
    return tr_ops.absence_trend_weekly(active, spells, t.calendar, _absent(t))


def cohort_median_by_school(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Median all-day absences per school over all reportable schools."""
    counts = _all_counts(Tables(spark, tables_dir), run_date)
    return rep_ops.exact_median(counts, "num_all_day_abs", ["sc"], "median_abs")


def absence_percentile_rank(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each student's percentile rank of all-day absences within the school."""
    shared_dir(spark)
    return rep_ops.percentile_rank(_all_counts(Tables(spark, tables_dir), run_date).checkpoint())


def threshold_crossings(spark: SparkSession, tables_dir: str,
                        before=_dt.date(2024, 2, 13), after=DEFAULT_RUN_DATE) -> DataFrame:
    """Students whose absence rate crossed the chronic share between two run dates."""
    t = Tables(spark, tables_dir)
    return rep_ops.threshold_crossings(_all_counts(t, before), _all_counts(t, after), S.chronic_share)


def band_changes(spark: SparkSession, tables_dir: str, before=_dt.date(2024, 2, 13),
                 after=DEFAULT_RUN_DATE, schools=(16,)) -> DataFrame:
    """Students whose colour band changed between two weekly runs."""
    t = Tables(spark, tables_dir)
    shared_dir(spark)

    def bands(run_date):
        counts = abs_ops.absence_counts(t.students, t.enrollments, t.calendar, t.attendance,
                                        t.absence_codes, run_date, schools, S).checkpoint()
        return rep_ops.absence_comparison(counts)

    return rep_ops.band_changes(bands(before), bands(after))


def summary_reconciliation(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Students whose stored day summaries disagree with the computed counts."""
    return aud_ops.summary_reconciliation(_all_counts(Tables(spark, tables_dir), run_date))


def enrollment_overlap_audit(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Students with overlapping current-year spells at one school."""
    return aud_ops.enrollment_overlap_audit(Tables(spark, tables_dir).enrollments, run_date)


def unknown_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded codes that the school or the district map does not define."""
    t = Tables(spark, tables_dir)
    return aud_ops.unknown_code_audit(t.attendance, t.absence_codes, t.code_map)


def code_definition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School code definitions that disagree with the district map."""
    t = Tables(spark, tables_dir)
    return aud_ops.code_definition_conflicts(t.absence_codes, t.code_map)


def attendance_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance rows of unknown students, per school."""
    t = Tables(spark, tables_dir)
    return aud_ops.attendance_orphans(t.attendance, t.students)


def conflicting_attendance_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student-days recorded with different marks."""
    return aud_ops.conflicting_attendance_versions(Tables(spark, tables_dir).attendance)


def calendar_duplicate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School days recorded more than once."""
    return aud_ops.calendar_duplicate_days(Tables(spark, tables_dir).calendar)


def mobility_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School changes during the current year."""
    return aud_ops.mobility_events(Tables(spark, tables_dir).enrollments)


def late_entry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-written attendance per school and week."""
    return aud_ops.late_entry_audit(Tables(spark, tables_dir).attendance)


def marks_outside_enrollment(spark: SparkSession, tables_dir: str,
                             run_date=_dt.date(2024, 3, 29)) -> DataFrame:
    """Live marks outside any enrolled school day, with the reason."""
    t = Tables(spark, tables_dir)
    spells = enr_ops.enrollment_spells(t.enrollments, run_date)
    return aud_ops.marks_outside_enrollment(t.attendance, t.students, t.calendar, spells)


def bad_email_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live contact and parent e-mail addresses that cannot be sent to."""
    t = Tables(spark, tables_dir)
    return aud_ops.bad_email_audit(t.raw("contacts"), t.raw("students"))


def household_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households of students linked by shared family e-mail addresses."""
    t = Tables(spark, tables_dir)
    return hh_ops.household_groups(t.students, t.contacts)


def household_recipients(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One recipient list per household of the run's reported students."""
    from rollcall.plans import weekly

    t = Tables(spark, tables_dir)
    schools, _ = weekly.route(run_date)
    households = hh_ops.household_groups(t.students, t.contacts)
    reported = weekly.weekly_report_for(t, run_date).select("id")
    roster = ros_ops.student_roster(t.students, t.schools, t.staff, t.code_values, run_date, S)
    recipients = ros_ops.student_contacts(roster, t.contacts, schools, S)
    return hh_ops.household_recipients(households, reported, recipients)


def household_recipients_by_language(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Recipient lists per household and message template, for one message per family and language."""
    from rollcall.plans import weekly

    return hh_ops.recipients_by_language(household_recipients(spark, tables_dir, run_date),
                                         weekly.template_choice(spark, tables_dir, run_date),
                                         Tables(spark, tables_dir).mail_templates)


def research_extract(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, smallest: int = 10,
                     secret: str | None = None) -> DataFrame:
    """Weekly attendance per student for outside researchers, without ids and small groups.

    Runs with one ``secret`` give a student the same key; without one, keys hold for this run only.
    """
    shared_dir(spark)
    return research.masked_extract(absence_trend_weekly(spark, tables_dir, run_date), Tables(spark, tables_dir).students,
                                   secret or secrets.token_hex(32), smallest)


def report_restatements(spark: SparkSession, tables_dir: str, until=_dt.date(2024, 3, 8)) -> DataFrame:
    """Students whose absences or colour band at a weekly send have since changed, for each send up to ``until``."""
    shared_dir(spark)
    t = Tables(spark, tables_dir)
    sends = (enr_ops.send_day_routing(spark, t.calendar, S)
             .where((F.col("run_date") <= F.lit(until)) & weekday_index("run_date").isin(*S.send_day_routes))
             .select("run_date", "sc").distinct())
    counted = rst_ops.absences_at_sends(
        sends, ros_ops.active_students(t.students, until, S), enr_ops.enrollment_spells(t.enrollments, until),
        t.calendar, t.attendance, t.absence_codes, S)
    return rst_ops.report_restatements(counted.checkpoint())


def _histories(t: Tables, run_date, active: DataFrame | None = None) -> DataFrame:
    """Each student's school days up to the run date, of all students or of the ``active`` ones."""
    spells = enr_ops.enrollment_spells(t.enrollments, run_date)
    if active is not None:
        spells = spells.join(active.select("sc", "sn").distinct(), ["sc", "sn"], "left_semi")
    return his_ops.student_days(spells, t.calendar, _absent(t), run_date)


def time_to_chronic(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per school, how many days students stay below a tenth of absences."""
    return his_ops.time_to_chronic(_histories(Tables(spark, tables_dir), run_date))


def absence_change_points(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The days on which a reportable student's rate of absence changed."""
    t = Tables(spark, tables_dir)
    return his_ops.absence_change_points(_histories(t, run_date, ros_ops.active_students(t.students, run_date, S)))


def absence_outbreaks(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The most unusual cluster of absences of each grade and school, and how often chance gives one like it."""
    shared_dir(spark)
    t = Tables(spark, tables_dir)
    active = ros_ops.active_students(t.students, run_date, S)
    return out_ops.absence_outbreaks(_histories(t, run_date, active).checkpoint(), active)


def skipping_groups(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Pairs and groups of students who miss the same single periods together more often than chance."""
    shared_dir(spark)
    t = Tables(spark, tables_dir)
    return skp_ops.skipping_groups(skp_ops.skips(_current(t), t.absence_codes, run_date, S))


def counselor_worklist(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each counselor's list of the run's students with a yellow or red bar, most absences first."""
    from rollcall.plans import weekly

    shared_dir(spark)
    t = Tables(spark, tables_dir)
    schools, _ = weekly.route(run_date)
    counts = weekly.absence_counts(spark, tables_dir, run_date, schools).checkpoint()
    return wl_ops.counselor_worklist(
        rep_ops.absence_comparison(counts), weekly.student_roster(spark, tables_dir, run_date), t.students,
        current_absence_streak(spark, tables_dir, run_date, min_days=1),
        weekly.codes_legend(spark, tables_dir, run_date, schools)).orderBy("sc", "counselor", "place")


def masked_extract(spark: SparkSession, tables_dir: str, secret: str | None = None, folder: str | None = None) -> DataFrame:
    """Copy the extract without personal data, for development and test mailings, and return the copied students.

    The copy replaces that of an earlier run in ``folder``, or else beside the other kept tables, and every job
    runs on it.  Runs with one ``secret`` give equal ids; without one, ids hold for this run only.
    """
    t = Tables(spark, tables_dir)
    folder, secret = folder or store_for(spark, tables_dir, "masked"), secret or secrets.token_hex(32)
    for name in masking.MASKED_TABLES:
        masking.masked_table(t.raw(name), name, secret).write.mode("overwrite").parquet(table_path(folder, name))
    for name in set(DIMENSION_TABLES) - set(masking.MASKED_TABLES):
        t.raw(name).write.mode("overwrite").parquet(table_path(folder, name))
    return Tables(spark, folder).raw("students")


def approx_cohort_median(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Approximate median of all-day absences over all reportable schools."""
    return sk_ops.approx_cohort_median(_all_counts(Tables(spark, tables_dir), run_date))


def approx_distinct_students_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct students per school and attendance code."""
    return sk_ops.approx_distinct_students_by_code(Tables(spark, tables_dir).attendance)


def approx_absence_quantiles(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Approximate deciles of absence rates per school."""
    return sk_ops.approx_absence_quantiles(_all_counts(Tables(spark, tables_dir), run_date))


def sis_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every table with its declared schema and report read, loaded and quarantined rows."""
    return load_ops.sis_load_audit(spark, tables_dir, store_for(spark, tables_dir, "load"))


RISK_AS_OF = _dt.date(2024, 3, 8)
RISK_CUTOFF = _dt.date(2023, 11, 30)


def _written_current(t: Tables) -> DataFrame:
    """The current student-days, chosen once and written for several uses."""
    path = shared_dir(t.spark, f"days-{uuid.uuid4().hex}")
    current = _current(t)
    current.write.parquet(path)
    return t.spark.read.schema(current.schema).parquet(path)


def _risk_features(t: Tables, current: DataFrame, as_of, cutoff) -> DataFrame:
    return fc_ops.risk_features(
        ros_ops.active_students(t.students, as_of, S), enr_ops.enrollment_spells(t.enrollments, as_of), t.calendar,
        current, tr_ops.absent_days(current, t.absence_codes, S), cutoff, S.chronic_share).checkpoint(eager=True)


def chronic_absence_risk_scores(spark: SparkSession, tables_dir: str, as_of=RISK_AS_OF,
                                cutoff=RISK_CUTOFF) -> DataFrame:
    """Risk scores with their labels and hold-out flags, for evaluation."""
    t = Tables(spark, tables_dir)
    return fc_ops.chronic_absence_risk(_risk_features(t, _written_current(t), as_of, cutoff))


def chronic_absence_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early-warning score in [0, 1] of later chronic absence, per reportable student."""
    return chronic_absence_risk_scores(spark, tables_dir).select("sc", "sn", "id", "risk")


def mark_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of autumn marks common among students who later become chronically absent."""
    t = Tables(spark, tables_dir)
    current = _written_current(t)
    return eff_ops.mark_sequences(current, _risk_features(t, current, RISK_AS_OF, RISK_CUTOFF), RISK_CUTOFF)


def band_effect(spark: SparkSession, tables_dir: str,
                run_dates=(_dt.date(2024, 1, 30), _dt.date(2024, 1, 31), _dt.date(2024, 2, 1))) -> DataFrame:
    """Whether a yellow or red bar in a send's messages changed attendance in the four weeks after it."""
    shared_dir(spark)
    t = Tables(spark, tables_dir)
    cells = []
    for day in run_dates:
        counts = abs_ops.absence_counts(t.students, t.enrollments, t.calendar, t.attendance, t.absence_codes, day,
                                        S.route(day)[0], S).checkpoint()
        until = day + _dt.timedelta(days=eff_ops.FOLLOWED_DAYS)
        days = F.filter("days", lambda d: d["dt"] > F.lit(day))
        away = F.filter(days, lambda d: d["absent"])
        later = _histories(t, until, counts).where(F.size(days) > 0).select("sc", "sn", (F.size(away) / F.size(days)).alias("later"))
        cells.append(eff_ops.around_bands(counts, rep_ops.cohort_median(counts), later).withColumn("run_date", F.lit(day)))
    keys = spark.createDataFrame([(day, band) for day in run_dates for band in eff_ops.BANDS], "run_date date, band string")
    return eff_ops.band_effect(reduce(DataFrame.unionByName, cells).checkpoint(), keys)


def absence_volume_forecast(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Expected absent students per school on the coming school days."""
    t = Tables(spark, tables_dir)
    daily = school_daily_attendance_rate(spark, tables_dir, run_date)
    return fc_ops.absence_volume_forecast(daily, t.calendar, run_date)
