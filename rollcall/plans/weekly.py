"""The weekly attendance run, as jobs over an extract folder.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns a DataFrame; run parameters are keyword arguments with the district
defaults (run date 2024-02-20, cohort [16]).  Nothing is collected: the
caller decides whether to write, show or count the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import absences as abs_ops
from rollcall.operators import enrollment as enr_ops
from rollcall.operators import messages as msg_ops
from rollcall.operators import report as rep_ops
from rollcall.operators import roster as ros_ops
from rollcall.settings import DEFAULT_COHORT, DEFAULT_RUN_DATE, DEFAULT_SETTINGS, as_date
from rollcall.sources.sinks import (code_map_source, preview_sink, read_report_csv, report_csv_sink, snapshot_sink,
                                    store_for, write_run_table)
from rollcall.sources.tables import Tables, shared_dir, table_path

S = DEFAULT_SETTINGS


def _counts_inputs(t: Tables):
    return t.students, t.enrollments, t.calendar, t.attendance, t.absence_codes


def active_students(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Students rows reportable on the run date."""
    return ros_ops.active_students(Tables(spark, tables_dir).students, run_date, S)


def eligible_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts allowed to receive attendance messages."""
    return ros_ops.eligible_contacts(Tables(spark, tables_dir).contacts, S)


def student_roster(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Active students with school name, counselor, language status and rank."""
    t = Tables(spark, tables_dir)
    return ros_ops.student_roster(t.students, t.schools, t.staff, t.code_values, run_date, S)


def student_contacts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                     schools=DEFAULT_COHORT) -> DataFrame:
    """Recipient list of the cohort: (id, em, pem)."""
    t = Tables(spark, tables_dir)
    roster = ros_ops.student_roster(t.students, t.schools, t.staff, t.code_values, run_date, S)
    return ros_ops.student_contacts(roster, t.contacts, schools, S)


def duplicate_active_students(spark: SparkSession, tables_dir: str,
                              run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Students with several roster rows, and the schools of those rows."""
    return ros_ops.duplicate_active_students(student_roster(spark, tables_dir, run_date))


def contact_coverage(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per school: reportable students reachable by contact, by parent e-mail, or not."""
    t = Tables(spark, tables_dir)
    return ros_ops.contact_coverage(t.students, t.contacts, run_date, S)


def enrollment_spells(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Current-year spells with open spells closed at the run date."""
    return enr_ops.enrollment_spells(Tables(spark, tables_dir).enrollments, run_date)


def enrollment_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First entry and, when all spells are closed, last leave per student and school."""
    return enr_ops.enrollment_envelope(Tables(spark, tables_dir).enrollments)


def enrolled_days(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One row per spell and enrolled school day."""
    t = Tables(spark, tables_dir)
    return enr_ops.enrolled_days(enr_ops.enrollment_spells(t.enrollments, run_date), t.calendar)


def last_school_days(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The five latest school days of the reference school up to the run date."""
    return enr_ops.last_school_days(Tables(spark, tables_dir).calendar, run_date, S)


def day_slot_labels(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The recent school days numbered oldest first, with grid labels."""
    return enr_ops.day_slot_labels(Tables(spark, tables_dir).calendar, run_date, S)


def period_meets_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which periods meet on each calendar day."""
    return enr_ops.period_meets_flags(Tables(spark, tables_dir).calendar)


def send_day_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools and layout reported on each run date."""
    return enr_ops.send_day_routing(spark, Tables(spark, tables_dir).calendar, S)


def attendance_marks_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live attendance marks, one row per period."""
    return abs_ops.attendance_marks_long(Tables(spark, tables_dir).attendance)


def absence_counts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                   schools=DEFAULT_COHORT) -> DataFrame:
    """Year-to-date absences and enrolled days of each reportable cohort student."""
    t = Tables(spark, tables_dir)
    return abs_ops.absence_counts(*_counts_inputs(t), run_date, schools, S)


def class_absences_by_period(spark: SparkSession, tables_dir: str,
                             run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each student's class absences split by period, all schools."""
    t = Tables(spark, tables_dir)
    return abs_ops.class_absences_by_period(*_counts_inputs(t), run_date, S)


def attendance_details(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                       schools=DEFAULT_COHORT) -> DataFrame:
    """Marks of each cohort student on the recent school days, with period flags."""
    t = Tables(spark, tables_dir)
    return abs_ops.attendance_details(*_counts_inputs(t), run_date, schools, S)


def code_titles(spark: SparkSession, tables_dir: str, schools=DEFAULT_COHORT) -> DataFrame:
    """Distinct live codes and titles of the cohort's schools."""
    return abs_ops.code_titles(Tables(spark, tables_dir).absence_codes, schools)


def code_map_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district code map with one definition per code."""
    return rep_ops.code_map_load(code_map_source(spark, table_path(tables_dir, "code_map")))


def code_label_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and colour of every recorded attendance code."""
    t = Tables(spark, tables_dir)
    return rep_ops.code_label_colors(t.attendance, t.code_map)


def cohort_median(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                  schools=DEFAULT_COHORT) -> DataFrame:
    """The cohort's median all-day absences and its row count."""
    return rep_ops.cohort_median(absence_counts(spark, tables_dir, run_date, schools))


COMPARISON_COLUMNS = ("sc", "id", "ln", "fn", "cl", "num_all_day_abs", "num_days_avg_miss",
                      "stumiss_width", "avgmiss_width", "abs_graph_bg")


def absence_comparison(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                       schools=DEFAULT_COHORT) -> DataFrame:
    """Bar widths and colour band of each student against the cohort median."""
    counts = absence_counts(spark, tables_dir, run_date, schools)
    return rep_ops.absence_comparison(counts).select(*COMPARISON_COLUMNS)


def student_day_marks(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                      schools=DEFAULT_COHORT) -> DataFrame:
    """One detail row per student and recent day, for the grid."""
    return rep_ops.student_day_marks(attendance_details(spark, tables_dir, run_date, schools))


def _grid_cells(t: Tables, run_date, schools):
    details = abs_ops.attendance_details(*_counts_inputs(t), run_date, schools, S)
    slots = enr_ops.day_slot_labels(t.calendar, run_date, S)
    return rep_ops.grid_cells(rep_ops.student_day_marks(details), slots, t.code_map), slots


def codes_legend(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                 schools=DEFAULT_COHORT) -> DataFrame:
    """Per student, the code labels of its grid in first-seen order."""
    t = Tables(spark, tables_dir)
    counts = abs_ops.absence_counts(*_counts_inputs(t), run_date, schools, S)
    cells, _ = _grid_cells(t, run_date, schools)
    return rep_ops.codes_legend(counts, cells)


def route(run_date, schools=None):
    """The cohort and layout of a run date; explicit schools keep the date's layout."""
    routed, layout = S.route(as_date(run_date))
    return (tuple(schools) if schools is not None else routed), layout


def _counts_and_rows(t: Tables, run_date, schools=None) -> tuple[DataFrame, DataFrame]:
    """The counts of a run and its report rows.

    The counts feed both the cohort median and the report rows, so they are
    checkpointed once (in the shared checkpoint folder) instead of being
    computed twice.
    """
    schools, _ = route(run_date, schools)
    shared_dir(t.spark)
    counts = abs_ops.absence_counts(*_counts_inputs(t), run_date, schools, S).checkpoint(eager=True)
    comparison = rep_ops.absence_comparison(counts)
    cells, slots = _grid_cells(t, run_date, schools)
    return counts, rep_ops.report_rows(comparison, cells, slots, S.recent_day_count)


def weekly_report_for(t: Tables, run_date=DEFAULT_RUN_DATE, schools=None) -> DataFrame:
    """The report over the tables of ``t``."""
    return rep_ops.in_report_order(_counts_and_rows(t, run_date, schools)[1])


def weekly_outputs(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                   folder: str | None = None) -> DataFrame:
    """Save the run's counts, report, report as CSV and five-row preview, and sum up what reads back.

    (output_name, rows_written, students, absences), one row per output, also for a run without
    students.  Each output replaces that of an earlier run of the date.  They lie in ``folder``, or
    else beside the other kept tables.
    """
    counts, rows = _counts_and_rows(Tables(spark, tables_dir), run_date)
    report = rep_ops.in_report_order(rows.checkpoint())
    folder = folder or store_for(spark, tables_dir, "weekly_outputs")
    csv = {name: f"{folder}/{name}/run_date={as_date(run_date)}" for name in ("report_csv", "preview_csv")}
    report_csv_sink(report, csv["report_csv"])
    preview_sink(report, csv["preview_csv"])
    saved = {"counts": snapshot_sink(counts, f"{folder}/counts", run_date),
             "report": snapshot_sink(report, f"{folder}/report", run_date),
             **{name: read_report_csv(spark, path, report.schema) for name, path in csv.items()}}
    sums = [df.agg(F.count(F.lit(1)).alias("rows_written"), F.countDistinct("id").alias("students"),
                   F.coalesce(F.sum("num_all_day_abs"), F.lit(0)).alias("absences"))
            .select(F.lit(name).alias("output_name"), "rows_written", "students", "absences")
            for name, df in saved.items()]
    return reduce(DataFrame.unionByName, sums)


def weekly_report(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                  schools=None) -> DataFrame:
    """The 86-column weekly report of the run date's cohort, in report order."""
    return weekly_report_for(Tables(spark, tables_dir), run_date, schools)


def template_choice(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The message template of each report row."""
    t = Tables(spark, tables_dir)
    _, layout = route(run_date)
    return msg_ops.template_choice(weekly_report_for(t, run_date), t.mail_templates, layout)


def recipients_by_language(spark: SparkSession, tables_dir: str,
                           run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Messages and distinct students per template."""
    return (template_choice(spark, tables_dir, run_date)
            .groupBy("template_key")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("id").alias("students")))


def messages_for(t: Tables, run_date=DEFAULT_RUN_DATE, caller_values: dict | None = None) -> DataFrame:
    _, layout = route(run_date)
    return msg_ops.render_messages(weekly_report_for(t, run_date), t.mail_templates, layout,
                                   caller_values)


def render_messages(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                    caller_values: dict | None = None) -> DataFrame:
    """One personalised message per report row (sc, id, template_key, subject, body).

    The messages are written as the run date's partition of the messages
    table (replacing an earlier run of that date) and returned as stored.
    """
    messages = messages_for(Tables(spark, tables_dir), run_date, caller_values)
    return write_run_table(messages, store_for(spark, tables_dir, "messages"), run_date)


def mail_outbox(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                caller_values: dict | None = None) -> DataFrame:
    """The queue a mailer sends from: each message of the run with each address it goes to.

    Written as the run date's partition of the outbox (replacing an earlier run of that date).
    """
    messages = messages_for(Tables(spark, tables_dir), run_date, caller_values)
    recipients = student_contacts(spark, tables_dir, run_date, route(run_date)[0])
    return write_run_table(msg_ops.outbox(messages, recipients), store_for(spark, tables_dir, "outbox"), run_date)
