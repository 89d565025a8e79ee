"""Near-duplicate documents: an n-gram Jaccard join found through MinHash bands.

A text's signature is the smallest value of its word n-grams under many hash
functions, cut into bands.  Band and row counts follow from the recall wanted at
the similarity threshold.  Texts that agree in a band are candidates, and a pair
counts only when the full n-gram sets reach the threshold.

Groups of thousands of copies never meet as all pairs.  Equal texts are one node.
Each node is first compared with the smallest node of its bands, which joins most
groups at once; after that, only nodes that share a band but lie in different
classes are compared.  The classes are those that all candidate pairs would give.
Links are counted last, within each class, in blocks that yield a number per text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.words import least_per_row, lists, mix, shingles, slices, utf8, word_hashes
from rollcall.operators.components import components

SIMILARITY = 0.8
WORDS = 5
RECALL = 0.999
# Hash functions a signature may use.
HASHES = 144
# A set of ids is sent to every task up to this many (16 MB of longs); beyond it, rows are shuffled.
SENT_IDS = 1_000_000
# Texts compared as one block.
BLOCK = 64
# Texts of a class that are counted as one block, and n-grams that are looked at together.
COUNTED = 256
GRAMS = 1 << 13


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES
                   ) -> tuple[int, int]:
    """The most selective (bands, rows) that find a pair of this similarity with this probability."""
    best = (1, 1)
    for rows in range(1, hashes + 1):
        agree = similarity ** rows
        bands = 1 if agree >= recall else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def _shingles(part: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words, _, rows = word_hashes(*utf8(part))
    return shingles(words, rows, size)


def signature(text: Column, bands: int, rows: int, size: int = WORDS) -> Column:
    """One hash per band of a whole text's n-grams; no bands for a text without words."""
    @F.arrow_udf("array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
        flat, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in slices(texts):
            grams, at = _shingles(part, size)
            full = np.flatnonzero(np.diff(at))
            small = (grams >> np.uint64(32)).astype(np.uint32)
            value, found = np.empty_like(small), np.zeros((len(full), bands), np.uint64)
            for k in range(bands * rows if len(full) else 0):
                np.bitwise_xor(small, seeds[0, k], out=value)
                np.multiply(value, seeds[1, k] | np.uint32(1), out=value)
                band = found[:, k // rows]
                band += np.minimum.reduceat(value, at[full])
                band[:] = mix(band + np.uint64(k + 1))
            flat.append(found.ravel().view(np.int64))
            counts.append(np.where(np.diff(at) > 0, bands, 0))
        return lists(np.concatenate(flat), np.append(0, np.cumsum(np.concatenate(counts))))

    return sign(text)


def gram_set(text: Column, size: int = WORDS) -> Column:
    """Hashes of a text's distinct n-grams, ascending."""
    @F.arrow_udf("array<long>")
    def grams(texts: pa.Array) -> pa.Array:
        sets = [np.zeros(0, np.uint64)]
        for part in slices(texts):
            found, at = _shingles(part, size)
            sets += [np.unique(found[lo:hi]) for lo, hi in zip(at, at[1:])]
        return lists(np.concatenate(sets).view(np.int64), np.cumsum([len(s) for s in sets]))

    return grams(text)


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of distinct longs."""
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both / max(len(x) + len(y) - both, 1))
        return pa.array(out, pa.float64())

    return compare(a, b)


def among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``ids``, without a shuffle if the counted ids are few."""
    few = ids.limit(SENT_IDS + 1).count() <= SENT_IDS
    return rows.join(F.broadcast(ids) if few else ids, key, "left_semi")


def _verified(texts: DataFrame, pairs: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (a, b) of text hashes whose full n-gram sets reach ``similarity``."""
    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("copy")).distinct()
    sets = (among(texts, ends, "copy").dropDuplicates(["copy"])
            .select("copy", gram_set(F.col("text"), size).alias("grams")).checkpoint())
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .where(jaccard(F.col("x"), F.col("y")) >= similarity).select("a", "b"))


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct (a, b) with a < b from two columns."""
    return (rows.where(F.col(one) != F.col(other))
            .select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct())


def _apart(met: DataFrame, links: DataFrame) -> DataFrame:
    """(band, copy, part, main, head) for bands whose members lie in several classes.

    ``main`` is the class with most members in the band, and ``head`` its smallest member there.
    """
    placed = (met.join(components(links), F.col("copy") == F.col("node"), "left")
              .select("band", "copy", F.coalesce("component", "copy").alias("part")))
    sizes = placed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n"), F.min("copy").alias("head"))
    split = (sizes.groupBy("band")
             .agg(F.max(F.struct("n", "part", "head")).alias("most"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1").select("band", F.col("most.part").alias("main"), F.col("most.head").alias("head")))
    return placed.join(split, "band").checkpoint()


def _between_classes(texts: DataFrame, apart: DataFrame, similarity: float, size: int) -> DataFrame:
    """Links (a, b) between members of different classes that share a band with one main class.

    Members are compared block by block, and a member yields one link to each class in a block, so a
    large class gives neither a large row nor a row per pair.
    """
    group = apart.select("main", "copy", "part").distinct()
    sets = (among(texts, group.select("copy").distinct(), "copy").dropDuplicates(["copy"])
            .select("copy", gram_set(F.col("text"), size).alias("grams")))
    parts = group.groupBy("main").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    member = (group.join(sets, "copy").join(parts, "main")
              .withColumn("block", F.pmod(F.xxhash64("copy", F.lit("block")), "blocks")).checkpoint())
    blocks = lambda rows, name: rows.groupBy("main", "block").agg(
        F.collect_list(F.struct("copy", "part", "grams")).alias(name)).drop("block")

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def compare(odd: pa.Array, every: pa.Array) -> pa.Array:
        out = []
        for left, right in zip(odd, every):
            (x, x_part, x_grams), (y, y_part, y_grams) = (
                (r.values.field("copy").to_numpy(), r.values.field("part").to_numpy(), r.values.field("grams"))
                for r in (left, right))
            x_size, y_size = (g.value_lengths().to_numpy() for g in (x_grams, y_grams))
            row = np.repeat(np.arange(len(y)), y_size)
            grams = y_grams.flatten().to_numpy()
            order = np.argsort(grams, kind="stable")
            grams, row = grams[order], row[order]
            links = []
            for i, own in enumerate(x_grams):
                own = own.values.to_numpy()
                low, high = np.searchsorted(grams, own), np.searchsorted(grams, own, "right")
                count = high - low
                hit = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                both = np.bincount(row[hit], minlength=len(y))
                near = np.flatnonzero((both >= similarity * (x_size[i] + y_size - both)) & (y_part != x_part[i]))
                near = near[np.unique(y_part[near], return_index=True)[1]]
                links += [{"a": min(x[i], y[j]), "b": max(x[i], y[j])} for j in near]
            out.append(links)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return (blocks(member.where("part <> main"), "odd").join(blocks(member, "every"), "main")
            .select(F.inline(compare("odd", "every"))))


def _classes(docs: DataFrame, key: str, text: str, similarity: float, size: int, recall: float) -> DataFrame:
    """(id, copy, part, class_id) of every document; ``part`` is null for one without words."""
    bands, rows = bands_and_rows(similarity, recall)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("copy"))
    signed = texts.select("id", "copy", signature(F.col("text"), bands, rows, size).alias("bands")).checkpoint()

    member = (signed.select("copy", F.posexplode("bands").alias("nth", "value"))
              .select("copy", F.xxhash64("nth", "value").alias("band")))
    shared = (member.groupBy("band").agg(F.min("copy").alias("hub"), F.max("copy").alias("last"))
              .where("hub < last").select("band", "hub"))
    met = member.join(shared, "band").distinct().checkpoint()
    first = _pairs(met.groupBy("copy").agg(F.min("hub").alias("hub")), "copy", "hub")
    links = _verified(texts, first, similarity, size).checkpoint()

    # Members that the links so far leave apart from their band's largest class meet a member of
    # that class; those still apart after that meet everyone in such bands outside their own class.
    apart = _apart(met, links)
    links = links.union(_verified(texts, _pairs(apart, "copy", "head"), similarity, size)).checkpoint()
    links = links.union(_between_classes(texts, _apart(met, links), similarity, size)).distinct().checkpoint()

    copies = signed.groupBy("copy").agg(F.min("id").alias("least"))
    nodes = (copies.join(components(links), F.col("copy") == F.col("node"), "left")
             .select("copy", "least", F.coalesce("component", "copy").alias("part")))
    named = nodes.groupBy("part").agg(F.min("least").alias("class_id"))
    own = F.size("bands") == 0
    return (signed.join(nodes.join(named, "part").select("copy", "part", "class_id"), "copy")
            .select("id", "copy", F.when(~own, F.col("part")).alias("part"),
                    F.when(own, F.col("id")).otherwise(F.col("class_id")).alias("class_id")))


def _partners(docs: DataFrame, found: DataFrame, text: str, similarity: float, size: int) -> DataFrame:
    """(copy, near): for each text of a class of several, the documents of other texts that reach ``similarity``.

    A class is cut into blocks of texts, and every two blocks are compared as one row that yields a
    count per text, so neither a row nor the number of rows grows with the pairs of texts.
    """
    nodes = found.where("part is not null").groupBy("part", "copy").agg(F.count(F.lit(1)).alias("copies"))
    several = (nodes.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("part", F.ceil(F.col("n") / COUNTED).alias("blocks")))
    member = (nodes.join(several, "part")
              .withColumn("block", F.pmod(F.xxhash64("copy", F.lit("block")), "blocks")).checkpoint())
    texts = docs.select(F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    sets = (among(texts, member.select("copy"), "copy").dropDuplicates(["copy"])
            .select("copy", gram_set(F.col("text"), size).alias("grams")))
    blocks = (member.join(sets, "copy").groupBy("part", "blocks", "block")
              .agg(F.collect_list(F.struct("copy", "copies", "grams")).alias("texts")).checkpoint())
    side = lambda others, one, other, name: blocks.select(
        "part", F.col("block").alias(one), F.explode(others).alias(other), F.col("texts").alias(name))
    met = (side(F.sequence("block", F.col("blocks") - 1), "i", "j", "left")
           .join(side(F.sequence(F.lit(0).cast("long"), "block"), "j", "i", "right"), ["part", "i", "j"]))

    @F.arrow_udf("array<struct<copy: long, near: long>>")
    def count(same: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for one, x, y in zip(same.to_pylist(), left, right):
            x, y = x.values, y.values
            near = _near(x.field("grams"), y.field("grams"), similarity)
            if one:
                near &= x.field("copy").to_numpy()[:, None] != y.field("copy").to_numpy()
            sides = [(x, near @ y.field("copies").to_numpy())]
            if not one:
                sides.append((y, x.field("copies").to_numpy() @ near))
            out.append([{"copy": c, "near": n} for rows, counts in sides
                        for c, n in zip(rows.field("copy").to_pylist(), counts.tolist()) if n])
        return pa.array(out, pa.list_(pa.struct([("copy", pa.int64()), ("near", pa.int64())])))

    return (met.select(F.inline(count(F.col("i") == F.col("j"), "left", "right")))
            .groupBy("copy").agg(F.sum("near").alias("near")))


def _near(x: pa.Array, y: pa.Array, similarity: float) -> np.ndarray:
    """Whether each set of ``x`` and each of ``y`` reach ``similarity``, as a table of booleans."""
    x_size, y_size = (g.value_lengths().to_numpy() for g in (x, y))
    x_grams, y_grams = (g.flatten().to_numpy() for g in (x, y))
    shared = np.intersect1d(x_grams, y_grams)
    places = []
    for grams, sizes in ((x_grams, x_size), (y_grams, y_size)):
        hit = np.isin(grams, shared)
        at, row = np.searchsorted(shared, grams[hit]), np.repeat(np.arange(len(sizes)), sizes)[hit]
        order = np.argsort(at, kind="stable")
        places.append((at[order], row[order]))
    both = np.zeros((len(x), len(y)))
    for low in range(0, len(shared), GRAMS):
        tables = []
        for (at, row), n in zip(places, (len(x), len(y))):
            lo, hi = np.searchsorted(at, (low, low + GRAMS))
            table = np.zeros((n, min(GRAMS, len(shared) - low)), np.float32)
            table[row[lo:hi], at[lo:hi] - low] = 1
            tables.append(table)
        both += tables[0] @ tables[1].T
    return both >= similarity * (x_size[:, None] + y_size - both)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY, size: int = WORDS, recall: float = RECALL) -> DataFrame:
    """(key, class_id, n_links): one row per document, with the class of near duplicates it is in.

    ``class_id`` is the smallest key of the class.  Two documents are in one class when links of
    at least ``similarity`` connect them; ``n_links`` counts all other documents of the class that
    reach ``similarity`` with this one, exact copies included.  Texts of fewer than ``size`` words
    compare as a whole.  A text without words (or null) is in a class of its own.  Rows that
    repeat a key stay, each in the class of its text; a class of null keys only has a null id.
    """
    found = _classes(docs, key, text, similarity, size, recall).checkpoint()
    equal = found.groupBy("copy").agg((F.count(F.lit(1)) - 1).alias("equal"))
    links = (equal.join(_partners(docs, found, text, similarity, size), "copy", "left")
             .select("copy", (F.col("equal") + F.coalesce("near", F.lit(0))).alias("n_links")))
    return found.join(links, "copy").select(
        F.col("id").alias(key), "class_id",
        F.when(F.col("part").isNull(), F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"))


def unique_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     similarity: float = SIMILARITY, size: int = WORDS, recall: float = RECALL) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one of the smallest key.

    A null key is the smallest.  Documents without words stay; of rows alike in key and text one does.
    """
    found = _classes(docs, key, text, similarity, size, recall).select("part", "id", "copy").checkpoint()
    first = (found.where("part is not null").groupBy("part").agg(F.min(F.struct("id", "copy")).alias("s")).select("s.*")
             .union(found.where("part is null").select("id", "copy")))
    row = docs.withColumn("_row", F.xxhash64(F.col(key), F.xxhash64(text)))
    return (among(row, first.select(F.xxhash64("id", "copy").alias("_row")).distinct(), "_row")
            .dropDuplicates(["_row"]).drop("_row"))
