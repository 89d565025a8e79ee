"""Column expressions for attendance marks, code labels and cell colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.sources.tables import col_or_lit

# Period columns of an attendance row, in the order the grid and legend walk them.
PERIOD_COLUMNS = ("a1", "a2", "a3", "a4", "a5", "a6")
MARK_COLUMNS = ("al", "a0") + PERIOD_COLUMNS

# The code shown in yellow whatever the code map says (tardy).
TARDY_CODE = "T"
# Code-map types shown in green: excused types and verified-absence types.
GREEN_FIRST_TYPES = (2,)
GREEN_LATER_TYPES = (4, 5)


def is_mark(c) -> Column:
    """A recorded, non-blank code.  NULL means not recorded; '' means present."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def code_label(code, title) -> Column:
    """'A - Absent' for a known code, the bare code when the title is unknown."""
    code = F.col(code) if isinstance(code, str) else code
    title = F.col(title) if isinstance(title, str) else title
    return F.when(title.isNull(), code).otherwise(F.concat(code, F.lit(" - "), title))


def mark_color(code, ad, ty) -> Column:
    """Cell colour of a mark; the first matching rule wins.

    Tardy is yellow; type 2 is green even when it counts as absent; a code that
    counts as absent is red; types 4 and 5 are green; anything else is blank.
    Unknown codes (NULL ``ad`` and ``ty``) fall through to blank.
    """
    code = F.col(code) if isinstance(code, str) else code
    ad = F.col(ad) if isinstance(ad, str) else ad
    ty = F.col(ty) if isinstance(ty, str) else ty
    return (F.when(code == F.lit(TARDY_CODE), F.lit("yellowbg"))
            .when(ty.isin(*GREEN_FIRST_TYPES), F.lit("greenbg"))
            .when(ad == F.lit(0), F.lit("redbg"))
            .when(ty.isin(*GREEN_LATER_TYPES), F.lit("greenbg"))
            .otherwise(F.lit("")))


def period_meets(bl, period) -> Column:
    """'X' when the period meets: the block list is blank or names the period.

    A NULL block list gives ''.  ``period`` may be a digit or a column.
    """
    bl = F.col(bl) if isinstance(bl, str) else bl
    p = col_or_lit(str(period)) if not isinstance(period, Column) else period
    return F.when((bl == F.lit("")) | bl.contains(p), F.lit("X")).otherwise(F.lit(""))


def period_counts(bl, period) -> Column:
    """True when a mark of ``period`` falls in a meeting of the day's block list.

    The all-day period 'AL' never appears in a block list, so all-day marks
    count only on days when every period meets (blank list).
    """
    bl = F.col(bl) if isinstance(bl, str) else bl
    p = F.col(period) if isinstance(period, str) else period
    return (bl == F.lit("")) | bl.contains(p)
