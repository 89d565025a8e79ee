"""What follows absences: the effect of a warning colour, and marks that come before chronic absence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.comparison import BAND_FLOOR
from rollcall.functions.marks import MARK_COLUMNS, is_mark
from rollcall.settings import as_date

BANDS = {"yellowbar": 1, "redbar": 2}  # where each band begins, in multiples of the baseline
FOLLOWED_DAYS = 28


def around_bands(counts: DataFrame, median: DataFrame, later: DataFrame) -> DataFrame:
    """(band, place, students, later, squares): students around each band's limit, by distance.

    ``counts`` has (sc, sn, num_all_day_abs), ``median`` one row with ``num_days_avg_miss``, and ``later``
    (sc, sn, later), a student's share of absent days in the weeks after.  ``place`` is positive beyond the
    limit.  ``later`` sums up the shares and ``squares`` their squares.  The result has a row for each
    distance, however many students there are.
    """
    base = F.greatest(F.lit(BAND_FLOOR), F.col("num_days_avg_miss"))
    bands = F.explode(F.array(*(F.struct(F.lit(b).alias("band"), (base * k).alias("limit")) for b, k in BANDS.items()))).alias("b")
    limits = median.select(base.alias("base"), bands).select("base", "b.*")
    place = F.col("num_all_day_abs") - F.col("limit") - 0.5
    return (counts.select("sc", "sn", "num_all_day_abs").distinct().join(later, ["sc", "sn"])
            .groupBy("num_all_day_abs").agg(F.count(F.lit(1)).alias("students"), F.sum("later").alias("later"),
                                            F.sum(F.col("later") * F.col("later")).alias("squares"))
            .join(F.broadcast(limits), (F.col("num_all_day_abs") > F.col("limit") - F.col("base"))
                  & (F.col("num_all_day_abs") <= F.col("limit") + F.col("base")))
            .select("band", place.alias("place"), "students", "later", "squares"))


def band_effect(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """(run_date, band, students, effect, low, high): the jump in later absence where a band begins.

    ``cells`` are rows of ``around_bands`` with their ``run_date``; ``keys`` has every (run_date, band) to
    report.  On either side of a limit a line is fitted by least squares, and the effect is the step between
    the two at the limit.  ``low`` and ``high`` are 1.96 heteroskedasticity-robust standard errors away.
    All three are null with fewer than five students, or fewer than two distances on a side.
    """
    n, x, y = F.col("students"), F.col("place"), F.col("later")
    side = ["run_date", "band", "beyond"]
    sided = cells.withColumn("beyond", F.col("place") > 0)
    sums = sided.groupBy(*side).agg(
        F.sum(n).alias("s0"), F.sum(n * x).alias("s1"), F.sum(n * x * x).alias("s2"), F.sum(y).alias("t0"),
        F.sum(x * y).alias("t1"), F.countDistinct("place").alias("places"))
    # The spread of one distance gives no line.
    spread = F.when(F.col("places") > 1, F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1"))
    lines = sums.select(*side, "places", "s0", "s1", "s2", spread.alias("d"), F.try_divide(F.col("s2") * F.col("t0") - F.col("s1") * F.col("t1"), spread).alias("at_limit"),
                        F.try_divide(F.col("s0") * F.col("t1") - F.col("s1") * F.col("t0"), spread).alias("slope"))
    fitted = F.col("at_limit") + F.col("slope") * x
    errors = F.col("squares") - 2 * fitted * y + n * fitted * fitted
    weight = F.try_divide(F.col("s2") - F.col("s1") * x, F.col("d"))
    sides = (sided.join(lines, side).groupBy(*side).agg(
        F.sum(n).alias("n"), F.max("at_limit").alias("at_limit"), F.sum(weight * weight * errors).alias("variance")))
    both = sides.groupBy("run_date", "band").agg(
        F.sum("n").alias("n"), F.max(F.when(F.col("beyond"), F.col("at_limit"))).alias("above"),
        F.max(F.when(~F.col("beyond"), F.col("at_limit"))).alias("below"), F.sum("variance").alias("variance"))
    effect = F.when(F.col("n") >= 5, F.col("above") - F.col("below"))
    error = 1.96 * F.sqrt(F.greatest("variance", F.lit(0.0)) * F.try_divide(F.col("n"), F.col("n") - 4))
    return (keys.join(both, ["run_date", "band"], "left")
            .select("run_date", "band", F.coalesce("n", F.lit(0)).cast("long").alias("students"), effect.alias("effect"),
                    (effect - error).alias("low"), (effect + error).alias("high")))


def _students_with(courses: DataFrame, sequences: list[list[str]]) -> DataFrame:
    """(found, students): how many of ``courses`` have each of ``sequences``, which hold all their own beginnings.

    All codes are met in turn, each on the first later date that has it, so a sequence goes on from where
    its beginning ended.  A thousand students are followed at once.
    """
    wanted = sorted(map(tuple, sequences), key=len)
    codes = sorted({code for s in wanted for code in s})
    number = {code: i for i, code in enumerate(codes)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for part in (batch["sequence"].slice(i, 1000) for i in range(0, len(batch), 1000)):
                dates = pc.list_value_length(part).to_numpy()
                marks = part.flatten()
                student = np.repeat(np.arange(len(part)), dates)
                place = np.arange(len(student)) - np.repeat(np.cumsum(dates) - dates, dates)
                of = np.repeat(np.arange(len(marks)), pc.list_value_length(marks).to_numpy())
                code = pc.index_in(marks.flatten(), value_set=pa.array(codes, pa.string())).fill_null(-1).to_numpy()
                of, code = of[code >= 0], code[code >= 0]
                # After a place, where each code's next date ends; ``over`` where there is none.
                over = int(dates.max(initial=0)) + 1
                after = np.full((over + 1, len(codes), len(part)), over, np.int32)
                after[place[of], code, student[of]] = place[of] + 1
                for at in range(over - 1, -1, -1):
                    np.minimum(after[at], after[at + 1], out=after[at])
                everyone = np.arange(len(part))
                ends = {(): np.zeros(len(part), np.int32)}
                for i, s in enumerate(wanted):
                    ends[s] = after[ends[s[:-1]], number[s[-1]], everyone]
                    total[i] += np.count_nonzero(ends[s] < over)
        yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.list_(pa.string())), pa.array(total)], ["found", "students"])

    return (courses.select("sequence").mapInArrow(count, "found array<string>, students long")
            .groupBy("found").agg(F.sum("students").alias("students")))


def mark_sequences(current: DataFrame, students: DataFrame, cutoff, least: float = 0.2) -> DataFrame:
    """(sequence, chronic_students, other_students, chronic_share, other_share): marks common before chronic absence.

    ``current`` has student-days and ``students`` (sc, sn, label), with label 1 for the later chronically
    absent.  A student has a sequence of codes that occur in its order on later and later dates up to
    ``cutoff``.  Listed is every sequence that at least the share ``least`` of those with label 1 have.
    """
    marks = F.array_distinct(F.filter(F.array(*MARK_COLUMNS), is_mark))
    dated = (current.where(F.col("dt") <= F.lit(as_date(cutoff))).select("sc", "sn", "dt", F.explode(marks).alias("code"))
             .groupBy("sc", "sn", "dt").agg(F.array_sort(F.collect_set("code")).alias("codes"))
             .groupBy("sc", "sn").agg(F.array_sort(F.collect_list(F.struct("dt", "codes"))).alias("days"))
             .select("sc", "sn", F.col("days.codes").alias("sequence")))
    courses = (students.select("sc", "sn", "label").distinct().join(dated, ["sc", "sn"], "left")
               .select("label", F.coalesce("sequence", F.array().cast("array<array<string>>")).alias("sequence")).checkpoint())
    chronic, others = courses.where("label = 1"), courses.where("label = 0")
    totals = courses.agg(F.count_if(F.col("label") == 1).alias("chronic"), F.count_if(F.col("label") == 0).alias("others")).first()
    # A tenth of a student less, so that a share of exactly ``least`` counts.
    support = max(least - 0.1 / max(totals.chronic, 1), 0.0)
    longest = courses.agg(F.coalesce(F.max(F.size("sequence")), F.lit(0))).first()[0]
    mined = PrefixSpan(minSupport=support, maxPatternLength=max(longest, 1)).findFrequentSequentialPatterns(chronic)
    # Of marks on one date only one serves, so sequences are made of single codes.
    found = (mined.where(F.forall("sequence", lambda codes: F.size(codes) == 1))
             .select(F.flatten("sequence").alias("found"), F.col("freq").alias("chronic_students")).checkpoint())
    # Frequent sequences are few, so each student's course is held against all of them at once.
    had = _students_with(others, [r.found for r in found.collect()]).withColumnRenamed("students", "other_students")
    share = lambda n, total: F.try_divide(n.cast("double"), F.lit(total))
    other = F.coalesce("other_students", F.lit(0))
    return (found.join(had, "found", "left")
            .select(F.col("found").alias("sequence"), "chronic_students", other.alias("other_students"),
                    share(F.col("chronic_students"), totals.chronic).alias("chronic_share"), share(other, totals.others).alias("other_share")))
