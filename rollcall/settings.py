"""District rules that decide who is reported, when, and how.

Every value here is a default that a caller may override by passing its own
``ReportSettings``.  The values describe one district's student-information
system: which schools send weekly attendance messages, which grades and
programmes are kept out of mailings, and which school's calendar fixes the
five-day grid shown in every message.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Schools whose students may be reported at all.
REPORTABLE_SCHOOLS: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 15, 16, 50, 60, 61, 62)

# Grade values that mark non-students (pre-school placeholders, adults, staff).
NON_STUDENT_GRADES: tuple[int, ...] = (-2, 14, 17, 18)

# Programme codes that keep a student out of attendance mailings.
MAIL_EXCLUDED_PROGRAMMES: tuple[str, ...] = ("K", "N")

# The school whose calendar sets the five recent school days for every cohort.
REFERENCE_SCHOOL = 16

# Number of recent school days shown in the weekly grid.
RECENT_DAY_COUNT = 5

# Periods counted for class absences: the all-day mark and periods 1..6.
COUNTED_PERIODS: tuple[str, ...] = ("AL", "1", "2", "3", "4", "5", "6")

# Code excluded from all-day absences, and codes excluded from class absences.
ALL_DAY_EXCLUDED_CODES: tuple[str, ...] = ("N",)
CLASS_EXCLUDED_CODES: tuple[str, ...] = ("E", "M")

# Contact relationships that never receive messages (emergency only, other).
EXCLUDED_RELATIONSHIPS: tuple[str, ...] = ("23", "99")

# Consent values that allow messages.
CONSENT_VALUES: tuple[str, ...] = ("", "Y")

DEFAULT_RUN_DATE = _dt.date(2024, 2, 20)
DEFAULT_COHORT: tuple[int, ...] = (16,)

# Send-day routing, by weekday with Monday = 0: the schools reported that day
# and the message layout.  Any other weekday falls back to FALLBACK_ROUTE.
SEND_DAY_ROUTES: dict[int, tuple[tuple[int, ...], str]] = {
    1: ((16,), "secondary"),
    2: ((2, 3, 4, 5, 6, 7, 8, 9), "elementary"),
    3: ((11, 12), "secondary"),
}
FALLBACK_ROUTE: tuple[tuple[int, ...], str] = ((16,), "secondary")

# A student is chronically absent after missing this share of enrolled days.
CHRONIC_SHARE = 0.1


@dataclass(frozen=True)
class ReportSettings:
    """The district rules as one value, so a job can run with other rules."""

    reportable_schools: tuple[int, ...] = REPORTABLE_SCHOOLS
    non_student_grades: tuple[int, ...] = NON_STUDENT_GRADES
    mail_excluded_programmes: tuple[str, ...] = MAIL_EXCLUDED_PROGRAMMES
    reference_school: int = REFERENCE_SCHOOL
    recent_day_count: int = RECENT_DAY_COUNT
    counted_periods: tuple[str, ...] = COUNTED_PERIODS
    all_day_excluded_codes: tuple[str, ...] = ALL_DAY_EXCLUDED_CODES
    class_excluded_codes: tuple[str, ...] = CLASS_EXCLUDED_CODES
    excluded_relationships: tuple[str, ...] = EXCLUDED_RELATIONSHIPS
    consent_values: tuple[str, ...] = CONSENT_VALUES
    send_day_routes: dict = field(default_factory=lambda: dict(SEND_DAY_ROUTES))
    fallback_route: tuple = FALLBACK_ROUTE
    chronic_share: float = CHRONIC_SHARE

    def route(self, run_date: _dt.date) -> tuple[tuple[int, ...], str]:
        """Schools and layout reported on ``run_date``."""
        return self.send_day_routes.get(run_date.weekday(), self.fallback_route)


DEFAULT_SETTINGS = ReportSettings()


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
