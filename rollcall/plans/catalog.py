"""Every job of the package by name, and the SQL statements that state some of them.

``QUERIES`` maps a job name to its function of ``(spark, tables_dir)``.
``stored_sql(name)`` returns the DuckDB statement stored beside the job
(``<name>.sql`` in this folder) when the result can be stated in plain SQL;
it reads the raw tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources

from rollcall.plans import analysis, stored_queries, streams, weekly

QUERIES = {
    "active_students": weekly.active_students,
    "eligible_contacts": weekly.eligible_contacts,
    "student_roster": weekly.student_roster,
    "student_contacts": weekly.student_contacts,
    "duplicate_active_students": weekly.duplicate_active_students,
    "contact_coverage": weekly.contact_coverage,
    "enrollment_spells": weekly.enrollment_spells,
    "enrollment_envelope": weekly.enrollment_envelope,
    "enrolled_days": weekly.enrolled_days,
    "last_school_days": weekly.last_school_days,
    "day_slot_labels": weekly.day_slot_labels,
    "period_meets_flags": weekly.period_meets_flags,
    "send_day_routing": weekly.send_day_routing,
    "attendance_marks_long": weekly.attendance_marks_long,
    "absence_counts": weekly.absence_counts,
    "class_absences_by_period": weekly.class_absences_by_period,
    "attendance_details": weekly.attendance_details,
    "code_titles": weekly.code_titles,
    "code_map_load": weekly.code_map_load,
    "code_label_colors": weekly.code_label_colors,
    "cohort_median": weekly.cohort_median,
    "absence_comparison": weekly.absence_comparison,
    "student_day_marks": weekly.student_day_marks,
    "codes_legend": weekly.codes_legend,
    "weekly_report": weekly.weekly_report,
    "template_choice": weekly.template_choice,
    "recipients_by_language": weekly.recipients_by_language,
    "render_messages": weekly.render_messages,
    "weekly_outputs": weekly.weekly_outputs,
    "mail_outbox": weekly.mail_outbox,
    "attendance_current": analysis.attendance_current,
    "contacts_current": analysis.contacts_current,
    "chronic_absence_rate": analysis.chronic_absence_rate,
    "school_daily_attendance_rate": analysis.school_daily_attendance_rate,
    "abnormal_absence_days": analysis.abnormal_absence_days,
    "period_absence_heatmap": analysis.period_absence_heatmap,
    "code_usage_by_week": analysis.code_usage_by_week,
    "tardy_counts": analysis.tardy_counts,
    "absence_streaks": analysis.absence_streaks,
    "current_absence_streak": analysis.current_absence_streak,
    "absence_trend_weekly": analysis.absence_trend_weekly,
    "cohort_median_by_school": analysis.cohort_median_by_school,
    "absence_percentile_rank": analysis.absence_percentile_rank,
    "threshold_crossings": analysis.threshold_crossings,
    "band_changes": analysis.band_changes,
    "summary_reconciliation": analysis.summary_reconciliation,
    "enrollment_overlap_audit": analysis.enrollment_overlap_audit,
    "unknown_code_audit": analysis.unknown_code_audit,
    "code_definition_conflicts": analysis.code_definition_conflicts,
    "attendance_orphans": analysis.attendance_orphans,
    "conflicting_attendance_versions": analysis.conflicting_attendance_versions,
    "calendar_duplicate_days": analysis.calendar_duplicate_days,
    "mobility_events": analysis.mobility_events,
    "late_entry_audit": analysis.late_entry_audit,
    "marks_outside_enrollment": analysis.marks_outside_enrollment,
    "bad_email_audit": analysis.bad_email_audit,
    "household_groups": analysis.household_groups,
    "household_recipients": analysis.household_recipients,
    "household_recipients_by_language": analysis.household_recipients_by_language,
    "research_extract": analysis.research_extract,
    "report_restatements": analysis.report_restatements,
    "time_to_chronic": analysis.time_to_chronic,
    "absence_change_points": analysis.absence_change_points,
    "absence_outbreaks": analysis.absence_outbreaks,
    "band_effect": analysis.band_effect,
    "mark_sequences": analysis.mark_sequences,
    "skipping_groups": analysis.skipping_groups,
    "counselor_worklist": analysis.counselor_worklist,
    "masked_extract": analysis.masked_extract,
    "parameterized_query": stored_queries.parameterized_query,
    "approx_cohort_median": analysis.approx_cohort_median,
    "approx_distinct_students_by_code": analysis.approx_distinct_students_by_code,
    "approx_absence_quantiles": analysis.approx_absence_quantiles,
    "sis_load_audit": analysis.sis_load_audit,
    "chronic_absence_risk": analysis.chronic_absence_risk,
    "absence_volume_forecast": analysis.absence_volume_forecast,
    "attendance_change_stream": streams.attendance_change_stream,
    "daily_absence_stream": streams.daily_absence_stream,
    "absence_counts_stream": streams.absence_counts_stream,
    "absence_alert_stream": streams.absence_alert_stream,
}


def stored_sql(name: str) -> str | None:
    """The stored DuckDB statement for ``name``, or None when it has none."""
    path = resources.files("rollcall.plans").joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
