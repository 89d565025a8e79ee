"""Date expressions: grid labels, weeks and weekdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_label(dt) -> Column:
    """English weekday, a space, then unpadded month/day: 'Tuesday 2/20'."""
    return F.date_format(_c(dt), "EEEE M/d")


def weekday_name(dt) -> Column:
    """English weekday name."""
    return F.date_format(_c(dt), "EEEE")


def weekday_index(dt) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(dt))


def week_start(dt) -> Column:
    """The Monday on or before ``dt``."""
    dt = _c(dt)
    return F.date_sub(dt, F.weekday(dt))
