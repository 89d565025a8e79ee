"""The students each counselor should follow up this week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLLOWED_BANDS = ("yellowbar", "redbar")


def counselor_worklist(comparison: DataFrame, roster: DataFrame, students: DataFrame, streaks: DataFrame,
                       legend: DataFrame) -> DataFrame:
    """(sc, counselor, place, sn, id, gr, ln, fn, pg, tl, num_all_day_abs, abs_graph_bg, streak_days, codes_used).

    One row per counselor and student with a yellow or red bar in ``comparison``; a student with two counselors
    is on both lists, and those without one share a list of their own (null).  ``place`` numbers a list from 1:
    most absences, then the longest current streak, then the lowest id and student number.
    """
    key = ["sc", "sn", "id"]
    followed = (comparison.where(F.col("abs_graph_bg").isin(*FOLLOWED_BANDS))
                .select(*key, "num_all_day_abs", "abs_graph_bg").distinct())
    counselors = roster.select(*key, F.nullif("counselor", F.lit("")).alias("counselor")).distinct()
    rows = (followed.join(counselors, key, "left")
            .join(students.select(*key, "gr", "ln", "fn", "pg", "tl").distinct(), key)
            .join(streaks.select(*key, "streak_days"), key, "left")
            .join(legend, "id", "left")
            .withColumns({"streak_days": F.coalesce("streak_days", F.lit(0)),
                          "codes_used": F.coalesce("codes_used", F.lit(""))}))
    # A school without counselors is one long list, so places are counted by absences and streak first.
    part = ["sc", "counselor", "num_all_day_abs", "streak_days"]
    down = (Window.partitionBy("sc", "counselor").orderBy(F.desc("num_all_day_abs"), F.desc("streak_days"))
            .rowsBetween(Window.unboundedPreceding, -1))
    before = (rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
              .select(*(F.col(c).alias(f"_{c}") for c in part), F.coalesce(F.sum("_n").over(down), F.lit(0)).alias("_before")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in part]
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*part).orderBy("id", "sn"))
    return (rows.join(before, same).withColumn("place", place.cast("int"))
            .select("sc", "counselor", "place", "sn", "id", "gr", "ln", "fn", "pg", "tl", "num_all_day_abs",
                    "abs_graph_bg", "streak_days", "codes_used"))
