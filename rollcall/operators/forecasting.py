"""Forward-looking jobs: an early-warning risk score and an absence forecast.

The risk score is a logistic regression (Spark ML) trained on autumn
attendance to predict chronic absence later in the year.  Training is
distributed by Spark ML; features and labels are built with DataFrame
operations keyed by student.  A fixed fifth of the students, chosen by a
hash of their key, is held out from training for evaluation.

The forecast predicts each school's absent students on its coming school
days from the same weekday's recent counts (a seasonal moving average), a
calculation over a fixed number of rows per school.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import weekday_index
from rollcall.operators import trends as tr_ops
from rollcall.operators.enrollment import school_days
from rollcall.settings import as_date

MIN_DAYS_EACH_SIDE = 20
HOLDOUT_BUCKETS = 5

FEATURES = ("autumn_rate", "autumn_absent", "autumn_days", "autumn_tardies", "grade")


def holdout_flag(*keys) -> F.Column:
    """True for the fifth of students held out from training (hash of the key)."""
    return F.pmod(F.xxhash64(*keys), F.lit(HOLDOUT_BUCKETS)) == 0


def risk_features(active: DataFrame, spells: DataFrame, calendar: DataFrame, current: DataFrame,
                  absent: DataFrame, cutoff, chronic_share: float) -> DataFrame:
    """Per (sc, sn, id): autumn features up to ``cutoff`` and the later chronic label."""
    c = as_date(cutoff)
    students = active.select("sc", "sn", "id", "gr").distinct()
    mine = spells.join(students.select("sc", "sn").distinct(), ["sc", "sn"], "left_semi")
    early = F.col("dt") <= F.lit(c)
    days = (tr_ops.membership_days(mine, calendar).groupBy("sc", "sn")
            .agg(F.count(F.when(early, 1)).alias("autumn_days"),
                 F.count(F.when(~early, 1)).alias("later_days")))
    missed = (tr_ops.absent_membership_days(mine, calendar, absent).groupBy("sc", "sn")
              .agg(F.count(F.when(early, 1)).alias("autumn_absent"),
                   F.count(F.when(~early, 1)).alias("later_absent")))
    tardy = F.greatest(*[(F.col(m) == F.lit("T")) for m in ("al", "a1", "a2", "a3", "a4", "a5", "a6")])
    tardies = (current.where(early & F.coalesce(tardy, F.lit(False)))
               .groupBy("sc", "sn").agg(F.count(F.lit(1)).alias("autumn_tardies")))
    rows = (students.join(days, ["sc", "sn"])
            .join(missed, ["sc", "sn"], "left")
            .join(tardies, ["sc", "sn"], "left")
            .na.fill(0, ["autumn_absent", "later_absent", "autumn_tardies"])
            .where((F.col("autumn_days") >= MIN_DAYS_EACH_SIDE) & (F.col("later_days") >= MIN_DAYS_EACH_SIDE)))
    return rows.select(
        "sc", "sn", "id",
        (F.col("autumn_absent") / F.col("autumn_days")).alias("autumn_rate"),
        F.col("autumn_absent").cast("double"), F.col("autumn_days").cast("double"),
        F.col("autumn_tardies").cast("double"), F.col("gr").cast("double").alias("grade"),
        (F.col("later_absent") >= F.lit(chronic_share) * F.col("later_days")).cast("double").alias("label"),
        holdout_flag("sc", "sn", "id").alias("holdout"))


def risk_model():
    """Standardised autumn features plus the school (one-hot) into a logistic regression."""
    return Pipeline(stages=[
        OneHotEncoder(inputCols=["sc"], outputCols=["school_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="numeric", handleInvalid="keep"),
        StandardScaler(inputCol="numeric", outputCol="scaled"),
        VectorAssembler(inputCols=["scaled", "school_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def chronic_absence_risk(features: DataFrame) -> DataFrame:
    """Train on the students not held out and score every student: (sc, sn, id, risk, label, holdout)."""
    model = risk_model().fit(features.where(~F.col("holdout")))
    scored = model.transform(features)
    return scored.select("sc", "sn", "id",
                         vector_to_array("probability")[1].alias("risk"), "label", "holdout")


def absence_volume_forecast(daily: DataFrame, calendar: DataFrame, run_date,
                            horizon_days: int = 21, history_weeks: int = 4) -> DataFrame:
    """Expected absent students per school on each school day after ``run_date``.

    The expectation is the mean absent count of the school's last
    ``history_weeks`` school days with the same weekday up to the run date.
    """
    d = as_date(run_date)
    past = daily.where(F.col("dt") <= F.lit(d)).withColumn("_wd", weekday_index("dt"))
    recent = (past.withColumn("_rn", F.row_number().over(
        Window.partitionBy("sc", "_wd").orderBy(F.col("dt").desc())))
        .where(F.col("_rn") <= history_weeks)
        .groupBy("sc", "_wd")
        .agg(F.avg("absent").alias("forecast_absent"), F.count(F.lit(1)).alias("basis_days")))
    end = d + _dt.timedelta(days=horizon_days)
    coming = (school_days(calendar).select("sc", "dt").distinct()
              .where((F.col("dt") > F.lit(d)) & (F.col("dt") <= F.lit(end)))
              .withColumn("_wd", weekday_index("dt")))
    return (coming.join(recent, ["sc", "_wd"])
            .select("sc", "dt", "forecast_absent", "basis_days"))
