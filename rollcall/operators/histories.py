"""Each student's school days in order, and what their course tells.

A student's days are one row with an array, made from the spells, the absent
days and the school's calendar, so no row per student and day is shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.enrollment import merged_spells, school_days
from rollcall.settings import as_date

# Days of the shortest segment between two changes, and what a change costs in logarithms of all days.
SEGMENT, PENALTY = 10, 3.0
# Before so many days nobody counts as chronically absent.
FIRST_JUDGED = 20


def student_days(spells: DataFrame, calendar: DataFrame, absent: DataFrame, run_date) -> DataFrame:
    """(sc, sn, days): each student's membership days up to ``run_date`` in order, with at least one.

    ``days`` holds (dt, dy, absent), by date and day number.  A day number with several dates counts on the
    first.  ``absent`` has the absent days (sc, sn, dy).
    """
    dates = (school_days(calendar).groupBy("sc", "dy").agg(F.min("dt").alias("dt")).where(F.col("dt") <= F.lit(as_date(run_date)))
             .groupBy("sc").agg(F.array_sort(F.collect_list(F.struct("dt", "dy"))).alias("_calendar")))
    ranges = merged_spells(spells).groupBy("sc", "sn").agg(F.collect_list(F.struct("ed", "ld")).alias("_in"))
    missed = absent.groupBy("sc", "sn").agg(F.collect_set("dy").alias("_missed"))
    member = F.filter("_calendar", lambda d: F.exists("_in", lambda r: d["dt"].between(r["ed"], r["ld"])))
    away = lambda d: F.coalesce(F.array_contains("_missed", d["dy"]), F.lit(False))
    return (ranges.join(missed, ["sc", "sn"], "left").join(dates, "sc")
            .select("sc", "sn", F.transform(member, lambda d: F.struct(
                d["dt"].alias("dt"), d["dy"].alias("dy"), away(d).alias("absent"))).alias("days"))
            .where(F.size("days") > 0))


def time_to_chronic(histories: DataFrame) -> DataFrame:
    """(sc, t, at_risk, became_chronic, share_below): for each school the share of students still below a tenth.

    A student becomes chronic on the first day t, from the twentieth on, by which a tenth of the days were
    missed.  Those who leave before count as long as they were there.
    """
    missed = F.filter(F.transform("days", lambda d, i: F.when(d["absent"], i + 1)), lambda t: t.isNotNull())
    # The share reaches a tenth on a missed day, or has done so by the first day that is judged.
    reached = F.transform(missed, lambda t, i: F.when(10 * (i + 1) >= F.greatest(t, F.lit(FIRST_JUDGED)), F.greatest(t, F.lit(FIRST_JUDGED))))
    ended = (histories.select("sc", F.size("days").alias("_n"), F.array_min(reached).alias("_chronic"))
             .select("sc", F.least("_n", "_chronic").alias("t"), (F.col("_chronic") <= F.col("_n")).alias("_is"))
             .groupBy("sc", "t").agg(F.count(F.lit(1)).alias("_ended"), F.count_if("_is").alias("became_chronic")))
    # At most one row for each school and number of days.
    onward = Window.partitionBy("sc").orderBy("t")
    rows = (ended.withColumn("at_risk", F.sum("_ended").over(onward.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .where("became_chronic > 0"))
    share = F.product(1 - F.col("became_chronic") / F.col("at_risk")).over(onward)
    return rows.select("sc", "t", "at_risk", "became_chronic", share.alias("share_below"))


def change_places(away: list[np.ndarray]) -> list[list[int]]:
    """For each series of 0 and 1 the places at which its rate changes, by the division of lowest cost.

    A segment costs twice its negative log-likelihood, and each one after the first ``PENALTY`` times the
    logarithm of the series' length.  All series are divided at once, from their ends to their beginnings;
    of divisions that cost the same the one that changes first is taken.
    """
    n = np.array([len(a) for a in away])
    width = int(n.max(initial=0))
    total = np.zeros((len(away), width + 1), np.int64)
    for row, a in enumerate(away):
        total[row, 1:len(a) + 1] = np.cumsum(a)
        total[row, len(a) + 1:] = total[row, len(a)]
    count = np.arange(width + 1)
    x_log_x = count * np.log(np.maximum(count, 1))
    penalty = PENALTY * np.log(np.maximum(n, 1))
    best = np.full((len(away), width + 1), np.inf)   # of the series from a place on, with the penalty for beginning there
    following = np.repeat(n[:, None], width + 1, axis=1)
    best[np.arange(len(away)), n] = 0
    for start in range(width - 1, -1, -1):
        # Each series' next segment ends at a place that leaves room for another one, or at its end.
        rows = np.flatnonzero((start == 0) | ((start >= SEGMENT) & (n - start >= SEGMENT)))
        rows = rows[n[rows] > start]
        if not len(rows):
            continue
        ends = np.arange(start + 1, width + 1)
        k = total[rows, start + 1:] - total[rows, start][:, None]
        length = ends - start
        cost = -2 * (x_log_x[k] + x_log_x[length - k] - x_log_x[length]) + best[rows, start + 1:]
        cost[(length < SEGMENT) & (ends != n[rows, None])] = np.inf
        least = cost.min(axis=1)
        following[rows, start] = ends[np.argmax(cost <= least[:, None] + 1e-9, axis=1)]
        best[rows, start] = least + (penalty[rows] if start else 0)
    out = []
    for row, size in enumerate(n):
        places, at = [], int(following[row, 0]) if size else 0
        while at < size:
            places.append(at)
            at = int(following[row, at])
        out.append(places)
    return out


def absence_change_points(histories: DataFrame) -> DataFrame:
    """(sc, sn, changed_on, rate_before, rate_after): the days on which a student's rate of absence changed."""
    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Series are divided a thousand at a time.
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                bounds = np.append(0, np.cumsum(pc.list_value_length(part["days"]).to_numpy()))
                days = part["days"].flatten()
                away = pc.struct_field(days, "absent").to_numpy(zero_copy_only=False).astype(np.int64)
                series = [away[a:b] for a, b in itertools.pairwise(bounds)]
                rows, at, before, after = [], [], [], []
                for row, places in enumerate(change_places(series)):
                    rates = [series[row][a:b].mean() for a, b in itertools.pairwise([0, *places, len(series[row])])]
                    rows += [row] * len(places)
                    at += [bounds[row] + place for place in places]
                    before += rates[:-1] if places else []
                    after += rates[1:]
                yield pa.RecordBatch.from_arrays(
                    [part["sc"].take(pa.array(rows, pa.int64())), part["sn"].take(pa.array(rows, pa.int64())),
                     pc.struct_field(days, "dt").take(pa.array(at, pa.int64())), pa.array(before, pa.float64()),
                     pa.array(after, pa.float64())], ["sc", "sn", "changed_on", "rate_before", "rate_after"])

    return histories.mapInArrow(changes, "sc int, sn long, changed_on date, rate_before double, rate_after double")
