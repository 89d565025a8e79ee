"""Document fingerprints by winnowing.

Every few words in a row give a hash.  Of each window of consecutive hashes the
smallest is chosen, the rightmost one on ties, so neighbouring windows mostly
agree and about two in nine hashes stay.  Two texts that share a run of
``words + window - 1`` words always share a chosen hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rollcall.llm.mixing import BLANKS

WORDS = 3
WINDOW = 8
# A chosen value is a hash of 32 bits above the place of its first word, counted down from here.
_PLACES = 1 << 30


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _every(values: Column, length: int, join: Callable[[Column, Column], Column], reach: int = 1) -> Column:
    """``join`` over each ``length`` values in a row, or over all if there are fewer, by doubling."""
    if reach == length:
        return values
    step = min(reach, length - reach)
    whole = lambda v: F.size(v) > reach
    return let(values, lambda v: _every(
        F.when(whole(v), F.slice(F.zip_with(v, F.slice(v, step + 1, F.size(v)), join), 1,
                                 F.greatest(F.size(v) - step, F.lit(1)))).otherwise(v),
        length, join, reach + step))


def winnow(text: Column, words: int = WORDS, window: int = WINDOW) -> Column:
    """The chosen values of a whole text, in order of place; ``hashes`` and ``places`` unpack them.

    Words are runs without ASCII blanks.  A text of fewer than ``words`` words has one value, and a
    null text or one without words has none.
    """
    bare = F.coalesce(F.btrim(text, F.lit(BLANKS)), F.lit(""))
    each = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{BLANKS}]+"))
    grams = _every(F.transform(each, lambda w: F.xxhash64(w)), words, lambda a, b: F.xxhash64(a, b))
    packed = F.transform(grams, lambda h, i: F.shiftleft(h.bitwiseAND(0xFFFFFFFF), 30)
                         + (_PLACES - 1 - i % _PLACES))
    return F.array_distinct(_every(packed, window, lambda a, b: F.least(a, b)))


def hashes(chosen: Column) -> Column:
    """The hashes of a text's chosen values."""
    return F.transform(chosen, lambda x: F.shiftright(x, 30))


def places(chosen: Column) -> Column:
    """The word, counted from 0, at which each chosen value begins."""
    return F.transform(chosen, lambda x: _PLACES - 1 - x.bitwiseAND(_PLACES - 1))


def fingerprint(chosen: Column) -> Column:
    """The hashes as text, in hexadecimal digits."""
    return F.array_join(F.transform(chosen, lambda x: F.hex(F.shiftright(x, 30))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared hashes over both texts' distinct hashes (0 to 1; 1 if neither has any)."""
    return let(F.struct(F.array_distinct(hashes(a)).alias("a"), F.array_distinct(hashes(b)).alias("b")),
                lambda s: F.when((F.size(s["a"]) + F.size(s["b"])) == 0, F.lit(1.0)).otherwise(
                    2.0 * F.size(F.array_intersect(s["a"], s["b"])) / (F.size(s["a"]) + F.size(s["b"]))))


def with_next(docs: DataFrame, key: str, columns: list[str], name: str = "next") -> DataFrame:
    """``docs`` with ``name``: a struct of the next row's ``columns`` by ascending ``key``.

    Null keys come first, equal keys follow in order of a hash of ``columns``, and the last row is
    followed by the first.  Rows are cut into many ranges of the key, and each range's first row is
    also sent to the range before it, so no task sees more than a few ranges.
    """
    value = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(value.alias("_value"))
    cuts = sorted(set(keys.approxQuantile("_value", [i / ranges for i in range(ranges)], 0.25 / ranges))
                  | {keys.agg(F.min("_value")).first()[0]} - {None})
    if not cuts:
        cuts = [0.0]
    starts = F.array(*[F.lit(c) for c in cuts])
    placed = docs.withColumn("_value", value)
    if len(cuts) > 1:
        placed = Bucketizer(splits=[float("-inf"), *cuts[1:], float("inf")],
                            inputCol="_value", outputCol="_range").transform(placed)
        placed = placed.withColumn("_range", F.col("_range").cast("int"))
    else:
        placed = placed.withColumn("_range", F.lit(0))
    before = F.when(F.col("_range") == 0, F.lit(len(cuts) - 1)).otherwise(F.col("_range") - 1)
    opens = F.col("_value") == F.element_at(starts, F.col("_range") + 1)
    sent = placed.select("*", F.explode(F.when(opens, F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("again")),
        F.struct(before.alias("range"), F.lit(True).alias("again")))).otherwise(F.array(
            F.struct(F.col("_range").alias("range"), F.lit(False).alias("again"))))).alias("_to"))
    order = Window.partitionBy("_to.range").orderBy("_to.again", "_value", key, F.xxhash64(*columns))
    return (sent.withColumn(name, F.lead(F.struct(*columns)).over(order))
            .where(~F.col("_to.again")).select(*docs.columns, name))


def replaced_ending(text: Column, other: Column) -> Column:
    """``text`` with its last quarter replaced by as many first characters of ``other``, or all it has."""
    length = F.char_length(text)
    quarter = F.floor(length / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), length - quarter), F.substring(other, F.lit(1), quarter))
