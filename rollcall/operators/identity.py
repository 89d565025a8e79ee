"""Entries of a register that are the same child, by probabilistic record linkage.

Two entries are compared by last name, first name, birth date and parent.  How
much an agreement tells follows from how often it happens between any two
entries and how often between two of one child.  The first is counted on pairs
dealt at random, the second learned by expectation maximisation, without any
pair known to be right.

Only entries that agree in two of last name, first name and birth date are
compared, whichever field a name stands in.  A block of entries that agree is
compared in parts, so a frequent name on one day is spread over many tasks.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.sources.tables import shared_dir

FIELDS = ("last", "first", "born", "parent")
# Entries of a block that are compared with as many others in one group.
PART = 500
# Each entry meets about so many others to count chance agreements.
_MET = 16
_ROUNDS = 50


def _pairs(keyed: DataFrame) -> DataFrame:
    """(a, b, key): every two entries with a common ``key``, once for each; ``entry`` holds an entry's values."""
    parts = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("n")).where("n > 0")
    own = keyed.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("entry.id"), F.col("n")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    a = own.select("key", F.col("part").alias("i"), every.alias("j"), F.col("entry").alias("a"))
    b = own.select("key", every.alias("i"), F.col("part").alias("j"), F.col("entry").alias("b"))
    return a.join(b, ["key", "i", "j"]).where("a.id < b.id").select("a", "b", "key")


def _levels(a: Column, b: Column) -> list[Column]:
    """How well each of ``FIELDS`` agrees, from 0 for not at all; null where a value is missing."""
    letters = lambda name: F.array_sort(F.split(F.lower(name), ""))
    longer = lambda x, y: F.startswith(x, F.concat(y, F.lit("-"))) | F.startswith(x, F.concat(y, F.lit(" ")))
    def name(one: str, other: str) -> Column:
        x, y = a[one], b[one]
        return (F.when(x.isNull() | y.isNull(), None).when(x == y, 3)
                .when((x == b[other]) & (y == a[other]), 2)
                .when(longer(x, y) | longer(y, x) | (letters(x) == letters(y)), 1).otherwise(0))
    swapped = lambda d: F.date_format(d, "yyyy-dd-MM")
    near = (F.abs(F.datediff(a["bd"], b["bd"])) <= 1) | (swapped(a["bd"]) == b["bd"].cast("string"))
    return [name("ln", "fn").alias("last"), name("fn", "ln").alias("first"),
            F.when(a["bd"] == b["bd"], 3).when(near, 1).when(a["bd"].isNotNull() & b["bd"].isNotNull(), 0).alias("born"),
            F.when(a["pg"] == b["pg"], 3).when(a["pg"].isNotNull() & b["pg"].isNotNull(), 0).alias("parent")]


def _weights(chance: list, met: list, entries: int) -> dict[tuple, float]:
    """The probability that two entries with each pattern of levels are one child.

    ``chance`` and ``met`` list patterns with their numbers, of random pairs and of those compared.
    """
    levels = range(4)
    total = max(entries * (entries - 1) / 2, 1)
    # Half a pair more than seen, so that no level is impossible.
    shares = lambda rows, field, extra: [
        (extra + sum(n for pattern, n in rows if pattern[field] == v))
        / (4 * extra + sum(n for pattern, n in rows if pattern[field] is not None)) for v in levels]
    by_chance = [shares(chance, f, 0.5) for f in range(len(FIELDS))]
    same = [[0.01, 0.05, 0.04, 0.9]] * len(FIELDS)
    children = max(0.01 * entries, 1.0)
    for _ in range(_ROUNDS):
        odds = {pattern: children / total * prod(same[f][v] / by_chance[f][v] for f, v in enumerate(pattern) if v is not None)
                for pattern, _ in met}
        likely = [(pattern, n * odds[pattern] / (1 + odds[pattern])) for pattern, n in met]
        children = max(sum(n for _, n in likely), 1e-3)
        same = [shares(likely, f, 0.5) for f in range(len(FIELDS))]
    return {pattern: o / (1 + o) for pattern, o in odds.items()}


def identity_links(entries: DataFrame, least: float = 0.5) -> DataFrame:
    """(entry_a, entry_b, probability): every two entries that are one child with a probability of ``least``.

    ``entries`` has a distinct ``id``, last name ``ln``, first name ``fn``, birth date ``bd`` and parent
    ``pg``; case matters only in misspellings, and null or empty values tell nothing.  Brothers and sisters
    share last name and parent, twins the birth date too, so entries whose first names have nothing in common
    are never linked.
    """
    spark = entries.sparkSession
    shared_dir(spark)
    filled = lambda c: F.when(F.trim(c) != "", F.trim(c)).alias(c)
    known = entries.select("id", filled("ln"), filled("fn"), F.to_date("bd").alias("bd"), filled("pg")).checkpoint()
    n = known.count()
    entry = F.struct("id", "ln", "fn", "bd", "pg")

    dealt = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(n // _MET, 1))).cast("string")
    patterns = lambda pairs: [(tuple(r[f] for f in FIELDS), r["count"]) for r in pairs.groupBy(*FIELDS).count().collect()]
    chance = patterns(_pairs(known.select(dealt.alias("key"), entry.alias("entry"))).select(*_levels(F.col("a"), F.col("b"))))

    # concat gives null where a part is missing, and such a key is left out.
    key = lambda *parts: F.concat(*(x for p in parts for x in (p.cast("string"), F.lit("\n"))))
    keys = F.array_compact(F.array(key(F.col("ln"), F.col("bd")), key(F.col("fn"), F.col("bd")), key(F.col("ln"), F.col("fn"), F.year("bd"))))
    blocks = (known.select(F.struct("id", "ln", "fn", "bd", "pg", F.array_distinct(keys).alias("keys")).alias("entry"))
              .select(F.explode("entry.keys").alias("key"), "entry"))
    # Two entries of several common blocks are compared in the first of them.
    pairs = (_pairs(blocks).where(F.array_intersect("a.keys", "b.keys")[0] == F.col("key"))
             .select(F.col("a.id").alias("entry_a"), F.col("b.id").alias("entry_b"), *_levels(F.col("a"), F.col("b")))
             .where("first IS NULL OR first > 0").checkpoint())
    # One row for each pattern of levels, of which there are a few hundred at most.
    found = _weights(chance, patterns(pairs), n)
    table = spark.createDataFrame([(*p, w) for p, w in found.items() if w >= least],
                                  ", ".join(f"_{f} int" for f in FIELDS) + ", probability double")
    same = [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in FIELDS]
    return pairs.join(F.broadcast(table), same).select("entry_a", "entry_b", "probability")
