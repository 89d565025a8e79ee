"""Mixing sources to target weights along a training curriculum.

Every source has a weight, which sets how many words the mix takes from it, and
a schedule, which says when: its share of demand at evenly spaced moments from
the start of training to its end.  A document's place in its source's stream is
the number of words before it; the moment at which the integrated schedule has
asked for as many words is its training position.  Documents sorted by position
are the mix.

Words before a document are summed in two steps, over ranges of a hash and then
within a range, so a source with a third of all documents is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Times a document may be repeated.
MOST_PASSES = 3
BLANKS = " \t\n\x0b\f\r"
# Ranges of the hash by which each source's documents are ordered: 2 to this power.
RANGE_BITS = 14


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII blanks (null: 0)."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(bare, F.lit("")) == "", F.lit(0)).otherwise(
        F.size(F.split(bare, f"[{BLANKS}]+"))).cast("long")


def source_targets(docs: DataFrame, weights: Sequence[float], source: str = "source", size: str = "size",
                   most: int = MOST_PASSES) -> DataFrame:
    """(source, nth, source_size, weight, target): the words the mix takes from each source.

    Sources in code-point order, null last, take ``weights`` in turn.  They share the total of all
    sizes by weight.  A target stops at ``most`` times its source's size, and the excess is shared
    by weight among the others until none is above.  Sources are few, so one task orders them.
    """
    every = Window.orderBy("_last", source)
    by_room = Window.orderBy("_room", "nth")
    sums = (docs.groupBy(source).agg(F.sum(size).cast("double").alias("source_size"))
            .withColumn("_last", F.col(source).isNull())
            .withColumn("nth", F.row_number().over(every) - 1)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("nth") % len(weights) + 1).cast("int")))
            .withColumn("_room", most * F.col("source_size") / F.col("weight")))
    # With the sources of less room for their weight full, the rest share what is left at this level;
    # it rises up to the first source that has room for its share, and falls after it.
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(most * F.col("source_size")).over(by_room.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0.0)))
             / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    return (sums.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .select(source, "nth", F.col("source_size").cast("long").alias("source_size"), "weight",
                    F.least(most * F.col("source_size"), F.col("_level") * F.col("weight")).alias("target")))


def moment(share: Column, schedule: Column) -> Column:
    """When (0 to 1) a schedule's integral reaches ``share`` (0 to 1) of its whole.

    ``schedule`` is an array of two or more weights at evenly spaced moments, linear in between.
    """
    parts = F.size(schedule) - 1
    area = F.transform(F.sequence(F.lit(1), parts),
                       lambda i: (F.element_at(schedule, i) + F.element_at(schedule, i + 1)) / 2)
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    want = share * total(area)
    state = F.aggregate(
        area, F.struct(F.lit(0).alias("part"), F.lit(0.0).alias("before"), F.lit(False).alias("done")),
        lambda s, a: F.when(s["done"] | (s["before"] + a >= want),
                            F.struct(s["part"].alias("part"), s["before"].alias("before"), F.lit(True).alias("done")))
        .otherwise(F.struct((s["part"] + 1).alias("part"), (s["before"] + a).alias("before"), F.lit(False).alias("done"))))
    part = F.least(state["part"], parts - 1)
    start, end = F.element_at(schedule, part + 1), F.element_at(schedule, part + 2)
    left = F.greatest(want - state["before"], F.lit(0.0))
    # The share x of the part solves start * x + (end - start) * x^2 / 2 = left; this form has no zero to divide by.
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * left, F.lit(0.0)))
    inside = F.when(left == 0, F.lit(0.0)).otherwise(F.least(2 * left / (start + root), F.lit(1.0)))
    return (part + inside) / parts


def mix(docs: DataFrame, targets: DataFrame, schedules: Sequence[Sequence[float]] = ((1.0, 1.0),),
        key: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``taken`` and ``positions``.

    ``taken`` is the number of words the mix takes from a document over all passes.  Whole passes
    over the source come first; the last one stops at the target, within a document if need be.
    ``positions`` has the training position (0 to 1) of each pass that takes any of it.  Sources
    take ``schedules`` in turn.  Documents without words take no part (0 taken, no position).
    The order within a source is that of a hash of key and size, so reruns agree; rows alike in
    both are interchangeable.  Columns of ``docs`` that are named like the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "taken", "positions")
    own = F.concat(F.when(F.col(source).isNull(), "1").otherwise("0"), F.coalesce(source, F.lit("")))
    order = F.xxhash64(F.col(key), F.col(size), F.lit("mix"))
    rows = docs.withColumns({"_source": own, "_order": order}).withColumn(
        "_range", F.shiftright("_order", 64 - RANGE_BITS))
    plan = F.broadcast(targets.select(  # a row for each source
        own.alias("_source"), "source_size", "target",
        F.element_at(F.lit([[float(w) for w in s] for s in schedules]), F.col("nth") % len(schedules) + 1)
        .alias("_schedule")))
    ranges = rows.groupBy("_source", "_range").agg(F.sum(size).alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_source", "_range", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    within = (Window.partitionBy("_source", "_range").orderBy("_order", key, size)
              .rowsBetween(Window.unboundedPreceding, -1))
    words = F.col(size)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    placed = (rows.join(ranges, ["_source", "_range"])
              .withColumn("_before", F.col("_start") + F.coalesce(F.sum(size).over(within), F.lit(0)))
              .join(plan, "_source")
              .withColumn("_passes", passes)
              .withColumn("_rest", F.round(F.col("target") - F.col("_passes") * F.col("source_size")).cast("long"))
              .withColumn("_last", F.greatest(F.lit(0), F.least(words, F.col("_rest") - F.col("_before")))))
    count = (F.col("_passes") + (F.col("_last") > 0).cast("long")).cast("int")
    share = lambda nth: F.least((F.col("_before") + nth * F.col("source_size")) / F.col("target"), F.lit(1.0))
    positions = F.when((words > 0) & (count > 0), F.transform(
        F.sequence(F.lit(0), count - 1), lambda nth: moment(share(nth), F.col("_schedule"))))
    return placed.select(
        *docs.columns, "source_size", "target",
        (F.col("_passes") * words + F.col("_last")).cast("long").alias("taken"),
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"))
