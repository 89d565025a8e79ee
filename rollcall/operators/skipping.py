"""Students who miss the same single periods together more often than chance.

A skip is a day on which a student was at school but missed some periods; its
slot is the day with the set of periods missed.  Two students who skip in the
same slot again and again probably go together.

Pairs are found over an index of two slots at a time.  A pair that stands out
shares several slots, so it shares two besides each student's commonest ones;
students who share one slot never meet, nor do those of a day on which everyone
leaves early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.marks import PERIOD_COLUMNS
from rollcall.operators.components import components
from rollcall.operators.trends import absent_code_definitions
from rollcall.settings import DEFAULT_SETTINGS, ReportSettings, as_date

# Slots that two students share at least, and how seldom chance may give as many.
FEWEST_TOGETHER, MOST_LIKELY = 2, 0.001
# Pairs of one group: expected number of such pairs by chance among all of a school.
GROUP_ERRORS = 0.05


def poisson_tail(mean: Column, count: Column) -> Column:
    """The chance that a Poisson count of ``mean`` reaches ``count`` (1 or more).

    The terms from ``count`` on are added up, so small chances keep their precision.
    """
    rest = F.lit(40) + (9 * F.sqrt(F.greatest(mean, count.cast("double")))).cast("int")
    until = F.greatest(count.cast("int"), F.ceil(mean).cast("int")) + rest
    return F.aggregate(
        F.sequence(F.lit(1), until), F.struct(F.exp(-mean).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct((s["term"] * mean / i).alias("term"),
                              (s["sum"] + F.when(i >= count, s["term"] * mean / i).otherwise(0.0)).alias("sum")),
        lambda s: F.least(s["sum"], F.lit(1.0)))


def skips(current: DataFrame, absence_codes: DataFrame, run_date,
          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(sc, sn, slot): days up to ``run_date`` with some but not all periods missed.

    ``current`` has one row per student-day and is read once.  ``slot`` is a struct of the day number and the
    missed periods, one bit each.
    """
    codes = (absence_codes.where((F.col("del") == 0) & (F.col("ad") == 0) & ~F.col("cd").isin(*settings.class_excluded_codes))
             .groupBy("sc").agg(F.collect_set("cd").alias("_codes")))
    missed = lambda c: F.coalesce(F.array_contains("_codes", F.col(c)), F.lit(False)).cast("int")
    periods = sum((missed(c) * (1 << i) for i, c in enumerate(PERIOD_COLUMNS)), F.lit(0))
    return (current.where(F.col("dt") <= F.lit(as_date(run_date))).join(codes, "sc")
            .select("sc", "sn", "dy", "al", periods.alias("periods"))
            .where((F.col("periods") > 0) & (F.col("periods") < (1 << len(PERIOD_COLUMNS)) - 1))
            .join(absent_code_definitions(absence_codes, settings), ["sc", "al"], "left_anti")
            .select("sc", "sn", F.struct("dy", "periods").alias("slot")))


def rare_twos(students: DataFrame) -> DataFrame:
    """``students`` once for each two slots, ``first`` and ``second``, under which a student meets others.

    ``slots`` are a student's ``size`` slots from rare to common.  Of ``fewest`` or more that a pair shares, the
    two rarest have the rest after them.
    """
    rare = lambda more: F.slice("slots", F.lit(1), F.least("size", F.col("size") - F.col("fewest") + more))
    twos = F.flatten(F.transform(rare(1), lambda a: F.transform(
        F.filter(rare(2), lambda b: b > a), lambda b: F.struct(a.alias("first"), b.alias("second")))))
    return students.select("*", F.inline(twos))


def skipping_groups(skipped: DataFrame) -> DataFrame:
    """(sc, sn_a, sn_b, together, expected, p_value, group_id) for pairs who share slots more often than chance.

    ``skipped`` has one row (sc, sn, slot) per student and slot.  ``expected`` is the number of shared slots if
    each student's skips fell into slots as the school's do.  ``group_id`` is the smallest number connected to a
    pair by pairs that are unlikely even among all pairs of the school, and null for other pairs.
    """
    skipped = skipped.checkpoint()
    # A school's slots are numbered from rare to common; they are as many as its days allow, however many students it has.
    slots = (skipped.groupBy("sc", "slot").agg(F.count(F.lit(1)).alias("m"))
             .withColumn("place", F.row_number().over(Window.partitionBy("sc").orderBy("m", "slot"))).checkpoint())
    students = (skipped.join(F.broadcast(slots), ["sc", "slot"]).groupBy("sc", "sn")
                .agg(F.array_sort(F.collect_list("place")).alias("slots")).withColumn("size", F.size("slots")).checkpoint())
    schools = slots.groupBy("sc").agg((F.sum(F.col("m") * F.col("m")) / F.pow(F.sum("m"), F.lit(2))).alias("chance"))
    sizes = students.groupBy("sc", "size").agg(F.count(F.lit(1)).alias("n"))
    numbers = sizes.groupBy("sc").agg(F.sum("n").alias("n"))
    schools = schools.join(numbers, "sc").select("sc", "chance", (F.col("n") * (F.col("n") - 1) / 2).alias("pairs"))
    # The fewest shared slots that can stand out: a partner who shares t slots has as many skips or more.
    fewest = F.array_min(F.filter(
        F.sequence(F.lit(FEWEST_TOGETHER), F.col("size")),
        lambda t: poisson_tail(F.col("size") * t * F.col("chance"), t) <= MOST_LIKELY * (1 + 1e-6)))
    able = (sizes.where(F.col("size") >= FEWEST_TOGETHER).join(schools, "sc")
            .select("sc", "size", "chance", "pairs", fewest.alias("fewest")).where("fewest is not null").checkpoint())
    met = rare_twos(students.join(F.broadcast(able), ["sc", "size"]))
    other = met.select("sc", "first", "second", F.col("sn").alias("sn_b"), F.col("slots").alias("slots_b"), F.col("size").alias("size_b"))
    shared = F.array_intersect("slots", "slots_b")
    # One count's chance is a part of the tail's and rules most pairs out at once.
    one = F.exp(-F.col("expected")) * F.pow("expected", "together") / F.factorial("together")
    # Two students count once, under the two rarest slots that they share.
    found = (met.withColumnRenamed("sn", "sn_a").join(other, ["sc", "first", "second"]).where("sn_a < sn_b")
             .withColumn("shared", shared).where((F.col("shared")[0] == F.col("first")) & (F.col("shared")[1] == F.col("second")))
             .select("sc", "sn_a", "sn_b", F.size("shared").cast("long").alias("together"),
                     (F.col("size") * F.col("size_b") * F.col("chance")).alias("expected"), "pairs")
             .where(F.coalesce(one <= MOST_LIKELY * (1 + 1e-6), F.lit(True)))
             .withColumn("p_value", poisson_tail(F.col("expected"), F.col("together")))
             .where(F.col("p_value") <= MOST_LIKELY)
             .withColumn("linked", F.col("p_value") * F.col("pairs") <= GROUP_ERRORS).checkpoint())
    node = lambda sn: F.struct(F.col("sc"), F.col(sn).alias("sn"))
    groups = (components(found.where("linked").select(node("sn_a").alias("a"), node("sn_b").alias("b")))
              .select(F.col("node.sc").alias("sc"), F.col("node.sn").alias("sn_a"), F.lit(True).alias("linked"),
                      F.col("component.sn").alias("group_id")))
    return (found.join(groups, ["sc", "sn_a", "linked"], "left")
            .select("sc", "sn_a", "sn_b", "together", "expected", "p_value", "group_id"))
