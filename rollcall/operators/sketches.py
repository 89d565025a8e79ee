"""Approximate statistics for dashboards over very large extracts.

These use Spark's mergeable sketches (quantile summaries and HyperLogLog++),
which aggregate partially on every task and merge small fixed-size states,
so a school holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.marks import MARK_COLUMNS, is_mark

# Quantile-summary accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
DECILES = tuple(round(k / 10, 1) for k in range(1, 10))


def approx_cohort_median(counts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: an approximate median of all-day absences and the exact row count."""
    return (counts.agg(F.percentile_approx("num_all_day_abs", 0.5, accuracy).alias("approx_median"),
                       F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 0)
            .select(F.col("approx_median").cast("long"), "n_rows"))


def approx_distinct_students_by_code(attendance: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct students per school and recorded code, live rows only."""
    marks = (attendance.where(F.col("del") == 0)
             .select("sc", "sn", F.explode(F.array(*[F.col(c) for c in MARK_COLUMNS])).alias("code"))
             .where(is_mark("code")))
    return (marks.groupBy("sc", "code")
            .agg(F.approx_count_distinct("sn", rsd).cast("double").alias("students")))


def approx_absence_quantiles(counts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles of the absence rate per school."""
    rate = F.col("num_all_day_abs") / F.col("num_days_enr")
    per_school = counts.groupBy("sc").agg(
        F.percentile_approx(rate, list(DECILES), accuracy).alias("_values"))
    return per_school.select(
        "sc", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"),
                                    F.col("_values").alias("value"))))
