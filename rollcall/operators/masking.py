"""Copies of the school tables without personal data.

Every new value follows from the old one and a secret, so tables still join,
households stay together and repeated rows stay repeated.  Numbers are permuted,
which keeps different ids different; texts become keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import SENDABLE_EMAIL, normalize_email, usable_email
from rollcall.operators.research import pseudonym

# Rounds of the permutation of numbers; four make it as good as a random one.
ROUNDS = 4
HALF = 31

# Columns that hold personal data, by table.
IDS = {"students": ("id",), "enrollments": ("id",), "contacts": ("pid",)}
NUMBERS = {"students": ("sn",), "enrollments": ("sn",), "attendance": ("sn",)}
TEXTS = {"students": ("ln", "fn", "pg", "ad", "zc", "tl"), "contacts": ("nm",), "staff": ("te",)}
ADDRESSES = {"students": ("pem", "sem"), "contacts": ("em",)}
MASKED_TABLES = ("students", "enrollments", "attendance", "contacts", "staff")


def masked_number(value: Column, secret: str, within: Column | None = None) -> Column:
    """``value`` (long) under a permutation of its own for each ``within``; null stays null.

    The lower 62 bits are permuted as two halves that take turns in changing each other, so equal numbers
    stay equal, different ones different, and none becomes negative that was not.
    """
    half = (1 << HALF) - 1
    name = F.coalesce(within.cast("string"), F.lit("-")) if within is not None else F.lit("")

    def turn(s: Column, nth: Column) -> Column:
        key = pseudonym(F.concat_ws(":", name, nth.cast("string"), s["right"].cast("string")), secret)
        mixed = F.conv(F.substring(key, 1, 8), 16, 10).cast("long").bitwiseAND(F.lit(half))
        return F.struct(s["right"].alias("left"), s["left"].bitwiseXOR(mixed).alias("right"))

    start = F.struct(F.shiftright(value, HALF).bitwiseAND(F.lit(half)).alias("left"), value.bitwiseAND(F.lit(half)).alias("right"))
    top = F.shiftleft(F.shiftright(value, 2 * HALF), 2 * HALF)
    return F.when(value.isNotNull(), F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
        lambda s: top.bitwiseOR(F.shiftleft(s["left"], HALF)).bitwiseOR(s["right"])))


def masked_text(value: Column, secret: str) -> Column:
    """A key in place of a text, with the text's trailing spaces; null and blank texts stay."""
    bare = F.rtrim(value)
    padding = F.substr(value, F.char_length(bare) + 1)
    return F.when(bare != "", F.concat(F.substring(pseudonym(bare, secret), 1, 24), padding)).otherwise(value)


def masked_address(value: Column, secret: str) -> Column:
    """An address that is new, and usable or not as the old one was; null and blank ones stay.

    Addresses that differ in case or outer white space only stay the same address.
    """
    plain = normalize_email(value)
    key = F.substring(pseudonym(plain, secret), 1, 32)
    return (F.when(F.coalesce(plain, F.lit("")) == "", value)
            .when(plain.rlike(SENDABLE_EMAIL), F.concat(key, F.lit("@example.org")))
            .when(usable_email(plain), F.concat(key, F.lit("@invalid")))
            .otherwise(key))


def masked_table(rows: DataFrame, name: str, secret: str) -> DataFrame:
    """The copy of table ``name``, row by row, with columns and types as they are."""
    made = {c: masked_number(F.col(c), secret) for c in IDS.get(name, ())}
    made |= {c: masked_number(F.col(c), secret, F.col("sc")) for c in NUMBERS.get(name, ())}
    made |= {c: masked_text(F.col(c), secret) for c in TEXTS.get(name, ())}
    made |= {c: masked_address(F.col(c), secret) for c in ADDRESSES.get(name, ())}
    if name == "students":
        made["bd"] = F.date_trunc("year", "bd").cast(rows.schema["bd"].dataType)
    return rows.withColumns(made)
