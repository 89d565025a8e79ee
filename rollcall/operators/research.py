"""Attendance for outside researchers: pseudonyms instead of ids, and no small groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pseudonym(value: Column, secret: str) -> Column:
    """A key that stands for ``value`` and can be computed only with ``secret``."""
    keyed = lambda text: F.sha2(F.concat(F.lit(f"{secret}:"), text), 256)
    return keyed(keyed(value.cast("string")))


def masked_extract(trend: DataFrame, students: DataFrame, secret: str, smallest: int = 10) -> DataFrame:
    """(student_key, sc, gr, week_start, days, absent_days) from weekly rows per (sc, sn).

    A grade of fewer than ``smallest`` students at a school becomes null, and a school's rows
    without a grade go if they are of fewer students than that.
    """
    rows = trend.join(students.select("sc", "sn", "id", "gr").distinct(), ["sc", "sn"]).checkpoint()
    people = rows.select("sc", "gr", "id").distinct()
    large = (people.groupBy("sc", "gr").agg(F.count(F.lit(1)).alias("n"))
             .where((F.col("n") >= smallest) & F.col("gr").isNotNull()).select("sc", "gr", F.lit(True).alias("_shown")))
    masked = lambda of: (of.join(large, ["sc", "gr"], "left")
                         .withColumn("gr", F.when(F.col("_shown"), F.col("gr"))).drop("_shown"))
    rest = (masked(people).where("gr is null").groupBy("sc").agg(F.countDistinct("id").alias("n"))
            .where(F.col("n") >= smallest).select("sc", F.lit(True).alias("_enough")))
    return (masked(rows).join(rest, "sc", "left").where("gr is not null or _enough")
            .select(pseudonym(F.col("id"), secret).alias("student_key"), "sc", "gr", "week_start", "days",
                    "absent_days"))
