"""Connected components of a graph given as pairs of ids.

Every round lets each node hand the smallest id in its neighbourhood to its
larger neighbours and then to its smaller ones (alternating large-star and
small-star steps).  Paths shorten by a constant factor each round, so a chain
of thousands of links needs about a dozen rounds, and no node's neighbours
are ever gathered in one place: a round is two grouped minima and two joins.
Each round is checkpointed in the shared folder; the driver sees only a row
count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.tables import shared_dir


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest id around that node."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (``a > b`` in ``links``)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    met = links.join(least, "a")
    return (met.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links``; ``component`` is its smallest connected id.

    ``links`` has two id columns of one orderable type.  Repeated links and
    links in both directions are fine; a link with a null end is ignored, and
    so is one from an id to itself.  No links give no rows.
    """
    shared_dir(links.sparkSession)
    left, right = links.columns
    now = (links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        now = _to_smaller(_to_larger(now)).checkpoint()
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(now.select("b", "b").distinct()))
