"""rollcall: weekly school-attendance analytics on Spark.

From student, enrolment, calendar, attendance and contact tables it builds
rosters and recipient lists, year-to-date absence counts, comparisons with
the cohort median, a five-day grid of marks, personalised weekly messages,
and the audits and trend reports a district attendance office runs.
"""
