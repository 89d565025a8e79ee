"""Clusters of absences in a school or grade over neighbouring days, by a scan statistic.

Every window of up to ten school days of every group is scored by how much
likelier its absences are with a rate of their own than with that of the group's
whole year.  How high scores get by chance is seen on replicates in which each
student's year is turned by a random number of days: habits and long illnesses
stay, what students miss together is lost.

Counts per group, day and replicate are all that is kept; they do not grow with
the number of students.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 10
REPLICATES = 199
# Groups whose counts a task holds at a time.
_HELD = 200


def _excess(absent: Column, expected: Column, every: Column) -> Column:
    """Log-likelihood ratio of ``absent`` of ``every`` absence in a window where ``expected`` were due."""
    rest = every - absent
    return (F.when(absent <= expected, 0.0)
            .otherwise(absent * F.log(absent / expected)
                       + F.when(rest > 0, rest * F.log(rest / (every - expected))).otherwise(0.0)))


def _windows(days: DataFrame, keys: list[str]) -> tuple[DataFrame, list[dict[str, Column]]]:
    """``days`` with running sums, and the columns of the windows that begin on a row, one for each length.

    ``days`` has ``n`` student-days and ``away`` absent ones for each of a group's dates.
    """
    group, order = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("dt")
    total = lambda c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = days.select(*keys, "dt", "n", "away", F.struct("dt", total("n").alias("n"), total("away").alias("away")).alias("sums"),
                         F.sum("n").over(group).alias("_all"), F.sum("away").over(group).alias("_every"))
    ahead = summed.select("*", *(F.lead("sums", i).over(order).alias(f"_{i}") for i in range(LONGEST))).where("_every > 0")
    windows = []
    for last in (F.col(f"_{i}") for i in range(LONGEST)):
        absent = last["away"] - F.col("sums.away") + F.col("away")
        expected = (last["n"] - F.col("sums.n") + F.col("n")) * F.col("_every") / F.col("_all")
        windows.append({"last_day": last["dt"], "absent": absent, "expected": expected,
                        "score": F.when(last.isNotNull(), _excess(absent, expected, F.col("_every")))})
    return ahead, windows


def _best_windows(days: DataFrame, keys: list[str]) -> DataFrame:
    """The highest-scoring window of each group, the earliest and then the shortest of several."""
    rows, windows = _windows(days, keys)
    best = F.array_min(F.array(*(F.when(w["score"].isNotNull(), F.struct(
        (-w["score"]).alias("less"), F.col("dt").alias("first_day"), *(w[c].alias(c) for c in ("last_day", "absent", "expected"))))
        for w in windows)))
    return (rows.select(*keys, best.alias("w")).groupBy(*keys).agg(F.min("w").alias("w"))
            .select(*keys, "w.first_day", "w.last_day", "w.absent", "w.expected", (-F.col("w.less")).alias("score")))


def _by_group(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` per grade, and summed up with a null grade per school."""
    whole = counts.groupBy("sc", *keys).agg(F.sum("n").alias("n"), F.sum("away").alias("away")).withColumn("gr", F.lit(None).cast("int"))
    return counts.select("sc", "gr", *keys, "n", "away").unionByName(whole).withColumn("whole", F.col("gr").isNull())


def _turned_counts(students: DataFrame, first, last, replicates: int) -> DataFrame:
    """(sc, gr, replicate, dt, away): absences of each group and date when every student's year is turned.

    ``students`` has (sc, gr, sn, dates, missed), the dates of a student's days and the places of absent ones
    among them; all dates are from ``first`` to ``last``.  Students of a group are brought together first, and a
    large group stays in several parts, so what is counted takes a few rows for each group, not for each student.
    """
    width = (last - first).days + 1
    begin = np.datetime64(first, "D").astype(np.int64)

    def rows(counts: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (sc, gr), count in counts.items():
            replicate, day = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(day), sc, np.int32)), pa.array(np.full(len(day), gr, np.int32)),
                 pa.array((replicate + 1).astype(np.int32)), pa.array((day + begin).astype(np.int32)).cast(pa.date32()),
                 pa.array(count[replicate, day])], ["sc", "gr", "replicate", "dt", "away"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch["dates"]).to_numpy()
            starts = np.cumsum(sizes) - sizes
            dates = batch["dates"].flatten().cast(pa.int32()).to_numpy() - begin
            absences = pc.list_value_length(batch["missed"]).to_numpy()
            missed = np.split(batch["missed"].flatten().to_numpy(), np.cumsum(absences)[:-1])
            turns = batch["turns"].flatten().to_numpy().reshape(len(batch), replicates)
            cells = np.arange(replicates)[:, None] * width
            for row, key in enumerate(zip(batch["sc"].to_pylist(), batch["gr"].to_pylist())):
                if key not in counts:
                    if len(counts) == _HELD:
                        yield from rows(counts)
                        counts = {}
                    counts[key] = np.zeros((replicates, width), np.int64)
                places = (turns[row][:, None] + missed[row]) % sizes[row]
                # A student's days are on different dates, so no cell is met twice.
                counts[key].reshape(-1)[cells + dates[starts[row] + places]] += 1
        yield from rows(counts)

    turns = F.transform(F.sequence(F.lit(1), F.lit(replicates)),
                        lambda r: F.pmod(F.xxhash64("sc", "sn", r), F.size("dates")).cast("int"))
    return (students.repartitionByRange("sc", "gr", "sn").select("sc", "gr", "dates", "missed", turns.alias("turns"))
            .mapInArrow(count, "sc int, gr int, replicate int, dt date, away long")
            .groupBy("sc", "gr", "replicate", "dt").agg(F.sum("away").alias("away")))


def absence_outbreaks(histories: DataFrame, grades: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """(sc, gr, first_day, last_day, absent, expected, score, p_value): each group's most unusual window.

    ``histories`` are those of ``student_days`` and ``grades`` has each student's (sc, sn, gr).  A null ``gr``
    stands for the whole school.  ``p_value`` is the share of replicates in which any group scores as high,
    this year's own course counting as one.
    """
    own = histories.join(grades.where("gr IS NOT NULL").groupBy("sc", "sn").agg(F.min("gr").alias("gr")), ["sc", "sn"])
    days = own.select("sc", "gr", F.inline("days")).groupBy("sc", "gr", "dt").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("absent").alias("away")).checkpoint()

    missed = F.filter(F.transform("days", lambda d, i: F.when(d["absent"], i)), lambda i: i.isNotNull())
    year = days.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).first()
    turned = _turned_counts(
        own.select("sc", "gr", "sn", F.col("days.dt").alias("dates"), missed.alias("missed")).where(F.size("missed") > 0),
        year.first or date.min, year.last or date.min, replicates)
    every = days.select("sc", "gr", "dt", "n", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    chance = every.join(turned, ["sc", "gr", "replicate", "dt"], "left").na.fill(0, ["away"])
    keys = ["sc", "gr", "whole"]
    rows, windows = _windows(_by_group(chance, ["replicate", "dt"]), [*keys, "replicate"])
    highest = rows.groupBy("replicate").agg(F.max(F.greatest(*(w["score"] for w in windows))).alias("score"))
    # One number for each replicate.
    scores = highest.agg(F.collect_list("score").alias("_chance"))
    reached = F.size(F.filter("_chance", lambda x: x >= F.col("score")))
    return (_best_windows(_by_group(days, ["dt"]), keys).where("score > 0.000001").join(F.broadcast(scores))
            .select("sc", "gr", "first_day", "last_day", "absent", "expected", "score",
                    ((1 + reached) / F.lit(replicates + 1)).alias("p_value")))
