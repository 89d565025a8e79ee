"""Declared schemas of the student-information tables.

Every table is read with these column names and types; a missing or mistyped
column is an error rather than a silent NULL.  ``KEY_COLUMNS`` names the
columns a row cannot do without; rows missing one are quarantined on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STUDENTS = _schema(
    ("id", _L), ("sc", _I), ("sn", _L), ("ln", _S), ("fn", _S), ("bd", _TS), ("gr", _I),
    ("ad", _S), ("cy", _S), ("st", _S), ("zc", _S), ("tl", _S), ("cl", _S), ("hl", _S),
    ("lf", _S), ("pg", _S), ("pem", _S), ("sem", _S), ("cu", _I), ("u11", _S), ("tg", _S),
    ("sp", _S), ("ed", _D), ("ld", _D), ("da", _I), ("de", _I), ("dp", _I), ("del", _I),
    ("dts", _TS),
)

ENROLLMENTS = _schema(
    ("sc", _I), ("sn", _L), ("id", _L), ("yr", _I), ("ed", _D), ("ld", _D), ("del", _I),
)

ATTENDANCE = _schema(
    ("sc", _I), ("sn", _L), ("dy", _I), ("dt", _D), ("al", _S), ("a0", _S), ("a1", _S),
    ("a2", _S), ("a3", _S), ("a4", _S), ("a5", _S), ("a6", _S), ("del", _I), ("dts", _TS),
)

CONTACTS = _schema(
    ("pid", _L), ("sq", _I), ("nm", _S), ("rl", _S), ("em", _S), ("an", _S), ("pc", _S),
    ("lw", _S), ("np", _I), ("del", _I), ("dts", _TS),
)

CALENDAR = _schema(("sc", _I), ("dy", _I), ("dt", _D), ("ho", _S), ("bl", _S))

ABSENCE_CODES = _schema(("sc", _I), ("cd", _S), ("ti", _S), ("ad", _I), ("del", _I))

CODE_MAP = _schema(("cd", _S), ("ti", _S), ("ad", _I), ("ty", _I))

CODE_VALUES = _schema(("tc", _S), ("fc", _S), ("cd", _S), ("de", _S))

SCHOOLS = _schema(("cd", _I), ("nm", _S))

STAFF = _schema(("sc", _I), ("tn", _I), ("te", _S))

MAIL_TEMPLATES = _schema(
    ("template_key", _S), ("layout", _S), ("lang", _I), ("subject", _S), ("body", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "students": STUDENTS,
    "enrollments": ENROLLMENTS,
    "attendance": ATTENDANCE,
    "contacts": CONTACTS,
    "calendar": CALENDAR,
    "absence_codes": ABSENCE_CODES,
    "code_map": CODE_MAP,
    "code_values": CODE_VALUES,
    "schools": SCHOOLS,
    "staff": STAFF,
    "mail_templates": MAIL_TEMPLATES,
}

# Columns without which a row is unusable.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "students": ("id", "sc", "sn"),
    "enrollments": ("sc", "sn", "yr"),
    "attendance": ("sc", "sn", "dy", "dt"),
    "contacts": ("pid", "sq"),
    "calendar": ("sc", "dy", "dt"),
    "absence_codes": ("sc", "cd"),
    "code_map": ("cd",),
    "code_values": ("tc", "fc", "cd"),
    "schools": ("cd",),
    "staff": ("sc", "tn"),
    "mail_templates": ("template_key",),
}

# Tables whose size does not grow with the number of students.
DIMENSION_TABLES = ("calendar", "absence_codes", "code_map", "code_values", "schools",
                    "staff", "mail_templates")
