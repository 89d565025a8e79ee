"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its words.  Words are ordered from rare to common, so two
lines similar enough must share a word among their first few; lines are joined
on those words only.  Sizes, the places of the shared word, a parity bitmap of the
whole set and the number of words under which a pair meets rule out most pairs, and
what is left is compared in full.  A line goes when an earlier line, by document key and place, matches it.

Copies and slight variants of one line never meet as all pairs: lines of equal
words are one, and under each word a line that resembles the earliest one there
is set against that one alone.  Only lines that no such comparison settles are
then compared with all earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.near_duplicates import SENT_IDS, among, jaccard
from rollcall.llm.words import lists, mix, slices, utf8, word_hashes
from rollcall.sources.tables import shared_dir

SIMILARITY = 0.8
# Words are counted in this many bins by hash; the counts only order words, so sharing a bin is harmless.
BINS = 1 << 16
# A line's bitmap has one bit for every word's parity in 64 places, and twice as many in long lines.
BITS = ("bits0", "bits1")
SHORT = 72
# Postings compared at a time; those of one word always are.
_TOGETHER = 1 << 18


def word_frequencies(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many words of all texts fall into each of ``BINS`` bins."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(word_hashes(*utf8(part))[0] & np.uint64(BINS - 1), minlength=BINS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bin", "n"])

    found = (texts.select(text).mapInArrow(count, "bin long, n long")
             .groupBy("bin").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(BINS, np.int64)
    out[found["bin"].to_numpy()] = found["n"].to_numpy()
    return out


def _line_words(part: pa.Array, rarity: np.ndarray):
    """Per line with words: its text, its place there, and its distinct words from rare to common."""
    data, bounds = utf8(part)
    breaks = np.flatnonzero(data == 10) + 1
    cuts = np.sort(np.concatenate([bounds, breaks]))
    text = np.repeat(np.arange(len(part)), np.diff(np.searchsorted(breaks, bounds, "right")) + 1)
    place = np.arange(len(text)) - np.searchsorted(text, text)
    hashes, _, rows = word_hashes(data, cuts)
    words = (rarity.take((hashes & np.uint64(BINS - 1)).view(np.int64)) << np.uint64(48)) | (hashes >> np.uint64(16))
    line = np.repeat(np.arange(len(text)), np.diff(rows))
    order = np.argsort(words)
    order = order[np.argsort(line[order].astype(np.min_scalar_type(len(text))), kind="stable")]
    words, line = words[order], line[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    words, line = words[new], line[new]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    return text[line[first]], place[line[first]], words, np.append(first, len(words))


def _rarity(frequencies: np.ndarray) -> np.ndarray:
    """The place of each bin in order of frequency, which fills a word's highest 16 bits."""
    return np.argsort(np.argsort(frequencies, kind="stable")).astype(np.uint64)


def line_sets(texts: DataFrame, frequencies: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """(id, version, line, copy, size, bits0, bits1, words) of every line of ``texts`` (id, version, text) that has words.

    ``copy`` is a hash of the line's word set, ``size`` the number of its words, and ``words`` are the rarest
    ones, of which similar lines share at least one.  They are the upper halves of the words' hashes, to take less
    room; should two words of a line have the same one, it stands there twice.  The bits are a bitmap of the whole set.
    """
    rarity = _rarity(frequencies)
    signed = lambda x: pa.array(x.view(np.int64))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for part in slices(batch["text"]):
                text, place, words, rows = _line_words(part, rarity)
                of, begin = pa.array(text + begin), begin + len(part)
                size = np.diff(rows)
                if not len(size):
                    continue
                bit = np.uint64(1) << (words & np.uint64(63))
                half = np.where(np.repeat(size > SHORT, size), (words >> np.uint64(6)) & np.uint64(1), np.uint64(0))
                first = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
                within = np.arange(len(words)) - np.repeat(rows[:-1], size)
                kept = words[within < np.repeat(first, size)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(of), batch["version"].take(of), pa.array(place.astype(np.int32)),
                     signed(np.add.reduceat(mix(words), rows[:-1])), pa.array(size.astype(np.int32)),
                     *(signed(np.bitwise_xor.reduceat(np.where(half == h, bit, np.uint64(0)), rows[:-1]))
                       for h in range(len(BITS))),
                     lists((kept >> np.uint64(32)).astype(np.uint32).view(np.int32), np.append(0, np.cumsum(first)))],
                    ["id", "version", "line", "copy", "size", *BITS, "words"])

    kind = texts.select("id").schema[0].dataType.simpleString()
    return texts.select("id", "version", "text").mapInArrow(
        sets, f"id {kind}, version long, line int, copy long, size int, "
        + ", ".join(f"{b} long" for b in BITS) + ", words array<int>")


def words_of_lines(text: Column, places: Column, frequencies: np.ndarray) -> Column:
    """All distinct words of each of the text's lines at ``places``, every one of which has words."""
    rarity = _rarity(frequencies)

    @F.arrow_udf("array<array<long>>")
    def words(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        chosen, counts = [], [0]
        for t, places in zip(texts, wanted):
            own = t.as_py().split("\n")
            chosen += [own[i] for i in places.as_py()]
            counts.append(len(chosen))
        found = [pa.array([], pa.list_(pa.int64()))]
        for part in slices(pa.array(chosen, pa.string())):
            _, _, words, rows = _line_words(part, rarity)
            found.append(lists(words.view(np.int64), rows))
        return lists(pa.concat_arrays(found), np.array(counts))

    return words(text, places)


def _differences(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many words of two similar lines may be in one only, from the sum of their sizes."""
    return size - 2 * np.ceil(size * (similarity / (1 + similarity)) - 1e-6)


def _may_match(x: np.ndarray, y: np.ndarray, rows: dict[str, np.ndarray], similarity: float) -> np.ndarray:
    """Whether sizes, bitmaps and the common word's places let the lines of two postings be similar enough."""
    size, place, fold = rows["size"], rows["place"], rows["fold"]
    both = size[x] + size[y]
    # Words on which two lines differ flip bits, so at least as many words differ as bits do.
    near = np.bitwise_count(fold[x] ^ fold[y]) <= both * np.float32((1 - similarity) / (1 + similarity) + 1e-6)
    few = np.flatnonzero(near)
    x, y, both = x[few], y[few], both[few]
    flips = sum(np.bitwise_count((rows[b][x] ^ rows[b][y]).view(np.uint64)).astype(int) for b in BITS)
    flips = np.where((size[x] > SHORT) & (size[y] > SHORT), flips, np.bitwise_count(fold[x] ^ fold[y]))
    # Both lines are in one order, so words before the common one are shared with such words only.
    shared = np.minimum(place[x], place[y]) + np.minimum(size[x] - place[x], size[y] - place[y])
    near[few] = ((flips <= _differences(both, similarity)) & (shared >= both * (similarity / (1 + similarity)) - 1e-6)
                 & (np.minimum(size[x], size[y]) >= similarity * np.maximum(size[x], size[y]) - 1e-6))
    return near


def _common(x: np.ndarray, y: np.ndarray, similarity: float) -> np.ndarray:
    """Words to join on that two similar lines of these sizes have in common, at least."""
    needed = np.ceil((x + y) * (similarity / (1 + similarity)) - 1e-6)
    spare = lambda size: size - np.ceil(similarity * size - 1e-9) + 1 - (size - needed)
    return np.maximum(np.minimum(spare(x), spare(y)), 1).astype(np.int32)


def _candidates(postings: DataFrame, similarity: float) -> DataFrame:
    """(a, b, alone, enough, met): lines ``a`` that may match an earlier line ``b``.

    A line that may match the earliest one under a word is given that one only, with ``alone`` set.
    ``met`` counts the words under which the two came together, and ``enough`` tells whether these
    are as many as similar lines have.
    """
    names = ("word", "nth", "size_place", *BITS)

    def compare(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        rows["size"], rows["place"] = (x.astype(np.int32) for x in np.divmod(rows["size_place"], 1 << 32))
        word, nth, size = rows["word"], rows["nth"], rows["size"]
        rows["fold"] = np.bitwise_xor.reduce([rows[b] for b in BITS]).view(np.uint64)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(word))))
        here = np.arange(len(word))
        first = np.flatnonzero(nth == np.minimum.reduceat(nth, starts)[group])
        earliest = first[np.searchsorted(first, starts)][group]
        later = here[nth != nth[earliest]]
        settled = _may_match(later, earliest[later], rows, similarity)
        found = [(later[settled], earliest[later[settled]], True)]
        # The others meet each other once, and those given the earliest line where these come before them.
        # Postings of a word are in order of size, so those of a fitting size are next to each other.
        place = (group << 32) + size
        given, rest = later[settled], later[~settled]
        smallest = (group[rest] << 32) + np.ceil(similarity * size[rest] - 1e-9).astype(np.int64)
        largest = (group[rest] << 32) + np.floor(size[rest] / similarity + 1e-9).astype(np.int64)
        for others, until in ((rest, np.arange(len(rest))),
                              (given, np.searchsorted(place[given], largest, "right"))):
            at = np.searchsorted(place[others], smallest)
            asking = rest
            while len(asking):
                left = at < until
                asking, at, until = asking[left], at[left], until[left]
                x, y = asking, others[at]
                may = _may_match(x, y, rows, similarity)
                x, y = x[may], y[may]
                before = nth[y] < nth[x]
                if others is rest:
                    x, y = np.where(before, x, y), np.where(before, y, x)
                    x, y = x[nth[x] != nth[y]], y[nth[x] != nth[y]]
                else:
                    x, y = x[before], y[before]
                found.append((x, y, False))
                at = at + 1
        a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        alone = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["nth"][a]), pa.array(rows["nth"][b]), pa.array(alone),
             pa.array(_common(rows["size"][a], rows["size"][b], similarity))], ["a", "b", "alone", "common"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting.append({n: batch[n].to_numpy(zero_copy_only=False) for n in names})
            count += len(batch)
            if count < _TOGETHER:
                continue
            rows = {n: np.concatenate([w[n] for w in waiting]) for n in names}
            last = int(np.searchsorted(rows["word"], rows["word"][-1]))  # the last word may go on
            if last:
                yield compare({n: v[:last] for n, v in rows.items()})
            waiting, count = [{n: v[last:] for n, v in rows.items()}], 0
        if waiting and len((rows := {n: np.concatenate([w[n] for w in waiting]) for n in names})["word"]):
            yield compare(rows)

    return (postings.select(*names).repartition("word").sortWithinPartitions("word", "size_place")
            .mapInArrow(scan, "a long, b long, alone boolean, common int").groupBy("a", "b")
            .agg(F.max("alone").alias("alone"), (F.count(F.lit(1)) >= F.max("common")).alias("enough"),
                 F.count(F.lit(1)).alias("met")))


def _earlier(sets: DataFrame, open_: DataFrame, similarity: float) -> DataFrame:
    """(a, b, met): each line ``a`` of ``open_`` with every earlier line ``b`` that may match it.

    The words of open lines go to where the other lines are, as long as they are few.  Two lines meet under
    the first of their common words alone, and only if they have as many as similar lines do.
    """
    asked = among(sets, open_, "nth").select(
        F.col("nth").alias("a"), F.col("size").alias("a_size"), *(F.col(b).alias(f"a_{b}") for b in BITS),
        F.col("words").alias("a_words")).checkpoint()
    few = asked.agg(F.coalesce(F.sum(F.size("a_words")), F.lit(0))).first()[0] <= SENT_IDS // 8
    asking = asked.withColumn("word", F.explode("a_words"))
    least = similarity / (1 + similarity)
    flips = [F.col(b).bitwiseXOR(F.col(f"a_{b}")) for b in BITS]
    apart = F.when((F.col("size") > SHORT) & (F.col("a_size") > SHORT), F.bit_count(flips[0]) + F.bit_count(flips[1])
                   ).otherwise(F.bit_count(flips[0].bitwiseXOR(flips[1])))
    shared = F.ceil((F.col("size") + F.col("a_size")) * least - 1e-6)
    longer, shorter = F.greatest("size", "a_size"), F.least("size", "a_size")
    # Of two similar lines' words to join on, the longer line's bound is the tighter one.
    common = F.greatest(shared - F.ceil(similarity * longer - 1e-9) + 1, F.lit(1))
    both = F.array_intersect("a_words", "words")
    met = F.size(both) + F.col("twice")
    twice = F.size("words") - F.size(F.array_distinct("words"))
    return (sets.select("nth", "size", *BITS, "words", twice.alias("twice"), F.explode("words").alias("word"))
            .join(F.broadcast(asking) if few else asking, "word")
            .where((F.col("nth") < F.col("a")) & (shorter >= similarity * longer - 1e-9)
                   & (apart <= F.col("size") + F.col("a_size") - 2 * shared)
                   & (met >= common) & (both[0] == F.col("word")))
            .select("a", F.col("nth").alias("b"), met.alias("met")))


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` written as a table of their own in the shared folder, where words take little room."""
    path = shared_dir(rows.sparkSession, f"lines-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _marked(sets: DataFrame, lines: DataFrame, mark: str) -> DataFrame:
    """``sets`` with the column ``mark``: whether the row's ``nth`` is among the distinct ones of ``lines``."""
    few = lines.limit(SENT_IDS + 1).count() <= SENT_IDS
    found = lines.select("nth", F.lit(True).alias(mark))
    return (sets.join(F.broadcast(found) if few else found, "nth", "left")
            .withColumn(mark, F.col(mark).isNotNull()))


def _postings(sets: DataFrame) -> DataFrame:
    """One row for each word to join on; ``size_place`` holds the line's size and, in its lower half, the word's place."""
    return (sets.select("nth", "size", *BITS, F.posexplode("words").alias("place", "word"))
            .select("word", "nth", (F.shiftleft(F.col("size").cast("long"), 32) + F.col("place")).alias("size_place"), *BITS))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """(id, version, line): the lines, counted from 0, that match an earlier one.

    ``id`` is the document's key and ``version`` a hash of its text.  Lines are in order of key
    (nulls first), version and place; a line without words is never repeated.  Rows that agree in
    key and text are one document written twice: their lines do not repeat each other.
    """
    shared_dir(docs.sparkSession)
    texts = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    frequencies = word_frequencies(texts)
    lines = _kept(line_sets(texts, frequencies, similarity))
    spot = F.struct("id", "version", "line")
    sets = _kept(lines.groupBy("copy")
                 .agg(F.min(F.struct(spot.alias("spot"), "size", *BITS, "words")).alias("s"),
                      F.count(F.lit(1)).alias("copies"))
                 .select("copy", "copies", "s.*").orderBy("spot").withColumn("nth", F.monotonically_increasing_id()))

    pairs = _candidates(_postings(sets), similarity).checkpoint()
    # Under its other words a line may have been given other ones, so a pair met twice is worth a look.
    matched = _matching(texts, sets, pairs.where("enough or (alone and met > 1)"), frequencies, similarity)
    # Lines that resembled the earliest one under a word, but match no line so far, meet all earlier ones.
    open_ = pairs.where("alone").select(F.col("a").alias("nth")).distinct().join(matched, "nth", "left_anti").checkpoint()
    matched = matched.union(_matching(texts, sets, _earlier(sets, open_, similarity), frequencies, similarity)).distinct()

    gone = _marked(sets.select("copy", "copies", "spot", "nth"), matched, "matched").where("matched or copies > 1")
    return (lines.select("copy", "id", "version", "line").join(gone.select("copy", "spot", "matched"), "copy")
            .where(F.col("matched") | (F.col("spot") != spot)).select("id", "version", "line"))


def _matching(texts: DataFrame, sets: DataFrame, pairs: DataFrame, frequencies: np.ndarray,
              similarity: float) -> DataFrame:
    """(nth): the lines ``a`` of pairs (a, b, met) whose full word sets are similar enough.

    One match is enough, so each line is first compared with the one that it has most words in common with, and
    with the others only if that one does not match.  So copies with slight changes are not all compared.
    """
    pairs = pairs.select("a", "b", "met").checkpoint()
    ends = pairs.select(F.col("a").alias("nth")).distinct().union(pairs.select("b").distinct()).distinct()
    spots = (among(sets.select("nth", "spot"), ends, "nth")
             .groupBy(F.col("spot.id").alias("_id"), F.col("spot.version").alias("_version"))
             .agg(F.collect_list(F.struct("nth", "spot.line")).alias("spots"))).checkpoint()
    few = spots.agg(F.coalesce(F.sum(F.size("spots") + 4), F.lit(0))).first()[0] <= SENT_IDS
    whole = (texts.join(F.broadcast(spots) if few else spots,
                        F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
             .select("spots.nth", words_of_lines(F.col("text"), F.col("spots.line"), frequencies).alias("words"))
             .select(F.inline(F.arrays_zip("nth", "words"))).dropDuplicates(["nth"]).checkpoint())

    def similar(some: DataFrame) -> DataFrame:
        return (some.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
                .where(jaccard(F.col("x"), F.col("y")) >= similarity - 1e-9)
                .select(F.col("a").alias("nth")).distinct().checkpoint())

    closest = pairs.groupBy("a").agg(F.max(F.struct("met", "b")).alias("m")).select("a", "m.b").checkpoint()
    matched = similar(closest)
    left = pairs.select("a", "b").join(matched.toDF("a"), "a", "left_anti").join(closest, ["a", "b"], "left_anti")
    return matched.union(similar(left))


def drop_lines(docs: DataFrame, repeated: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` found, and their number in ``_dropped``."""
    def cut(content: Column, gone: Column) -> Column:
        # As a lambda's variable, the text is split once and not for every line.
        return F.transform(F.array(F.split(content, "\n")), lambda own: F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(own) - 1), gone), lambda i: F.get(own, i)), "\n"))[0]

    gone = (repeated.distinct().groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
            .agg(F.collect_list("line").alias("_lines"))).checkpoint()
    met = docs.join(gone, F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_version")), "left")
    return met.select(
        *[F.when(F.col("_lines").isNotNull(), cut(F.col(text), F.col("_lines"))).otherwise(F.col(text)).alias(c)
          if c == text else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_lines"), F.lit(0)).alias("_dropped"))
