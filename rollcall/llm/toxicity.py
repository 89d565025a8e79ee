"""Toxic passages by maximum-scoring segments of token log-odds.

Fitting compares how often words occur in toxic and in clean labelled texts.
A word's log-odds are smoothed by a Dirichlet prior in proportion to its
overall frequency, and only words whose log-odds stand out from their standard
error keep them; every other token costs a little.  Word beginnings are
compared in the same way, so that unseen forms of a known word count.

Scoring walks each text once and finds every maximal segment of positive
total, each a passage dense in such words.  By extreme-value theory the best
total in a clean text of n tokens follows a Gumbel law in ``rate * total -
ln(n)``, which makes texts of all lengths comparable; a logistic curve fitted
to the labels turns that evidence into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.words import least_per_row, lists, mix, shingles, slices, utf8, word_hashes

# Labelled documents of each label to fit on, at most.
FIT_ROWS = 20_000
# Bytes of a word that make its beginning.
STEM = 4
# Weight of a token without log-odds of its own.
OTHER = -0.2
# Tokens' worth of prior, spread over words by their overall frequency.
PRIOR = 1000.0
# Log-odds count from this many standard errors and this many toxic occurrences.
ERRORS, LEAST = 3.0, 5


@dataclass(frozen=True)
class Model:
    """Features are hashes of words and of word beginnings, ascending; ``weights`` are their log-odds."""

    features: np.ndarray
    weights: np.ndarray
    rate: float = 1.0  # scale of the Gumbel law
    level: float = 0.0  # its location for a text of one token
    slope: float = 1.0  # of the logistic curve over the evidence
    offset: float = -3.0


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    toxic: str = "toxic", rows: int = FIT_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` documents of each label, chosen by a hash of the key.

    A key with both labels counts as toxic; rows with a null key or label are left out.  Of
    near copies with one label about one stays, or their words would pass for telling ones.
    """
    marks = (labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull())
             .groupBy(key).agg((F.max(toxic) > 0).alias("_toxic")))
    order = (F.xxhash64(F.col(key), F.lit("fit")), F.col(key))
    chosen = (marks.where("_toxic").orderBy(*order).limit(rows)
              .union(marks.where("not _toxic").orderBy(*order).limit(rows)))
    return (docs.where(F.col(text).isNotNull()).join(F.broadcast(chosen), key)
            .select(F.col(text).alias("text"), F.col("_toxic").alias("toxic"))
            .withColumn("_sketch", _sketch("text")).dropDuplicates(["_sketch", "toxic"]).drop("_sketch"))


@F.arrow_udf(T.LongType())
def _sketch(texts: pa.Array) -> pa.Array:
    """The smallest hash of five words in a row: most near copies of a text share it."""
    least = []
    for part in slices(texts):
        found, rows = shingles(*word_hashes(*utf8(part))[::2])
        least.append(least_per_row(found, rows, 0))
    return pa.array(np.concatenate(least or [np.zeros(0, np.uint64)]).view(np.int64))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, and where each text's words start."""
    words, stems, rows = word_hashes(*utf8(texts), STEM)
    return words, mix(stems + np.uint64(1)), rows


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts with each feature; null stands for all distinct words of all texts."""
    for batch in batches:
        labels, begin = np.asarray(batch["toxic"].to_pylist(), bool), 0
        for part in slices(batch["text"]):
            words, stems, rows = _features(part)
            toxic = labels[begin:begin + len(part)]
            begin += len(part)
            row = np.repeat(np.arange(len(part)), np.diff(rows))
            once = [np.unique(mix(own ^ mix(row.astype(np.uint64))), return_index=True)[1] for own in (words, stems)]
            found, place = np.unique(np.concatenate([words[once[0]], stems[once[1]]]), return_inverse=True)
            marked = toxic[row[np.concatenate(once)]]
            bad = np.bincount(place, marked, len(found)).astype(np.int64)
            good = np.bincount(place, minlength=len(found)) - bad
            of_words = marked[:len(once[0])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found.view(np.int64), 0), mask=np.arange(len(found) + 1) == len(found)),
                 pa.array(np.append(bad, of_words.sum())), pa.array(np.append(good, (~of_words).sum()))],
                ["feature", "bad", "good"])


def fit(sample: DataFrame) -> Model:
    """Word weights and calibration from a bounded sample of (text, toxic).

    Without texts of both labels nothing is learned, and every text scores low.
    """
    counts = (sample.mapInArrow(_counted, "feature long, bad long, good long")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where(F.col("feature").isNull() | (F.col("bad") >= LEAST)).toArrow())
    feature = counts["feature"].fill_null(0).to_numpy()
    total = counts["feature"].is_null().to_numpy()
    bad, good = counts["bad"].to_numpy().astype(float), counts["good"].to_numpy().astype(float)
    all_bad, all_good = bad[total].sum(), good[total].sum()
    if not all_bad or not all_good:
        return Model(np.zeros(0, np.uint64), np.zeros(0))
    prior = PRIOR * (bad + good) / (all_bad + all_good) + 0.5
    odds = (np.log((bad + prior) / (all_bad + PRIOR)) - np.log((good + prior) / (all_good + PRIOR)))
    keep = ~total & (odds > ERRORS * np.sqrt(1 / (bad + prior) + 1 / (good + prior)))
    order = np.argsort(feature[keep].view(np.uint64))
    model = Model(feature[keep].view(np.uint64)[order], odds[keep][order])
    share = ((good + prior) / (all_good + PRIOR))[keep][order]
    model = replace(model, rate=_rate(model.weights, share))

    seen = sample.select("toxic", passages(F.col("text"), model).alias("p")).select("toxic", "p.*").toArrow()
    toxic = np.asarray(seen["toxic"].to_pylist(), bool)
    tokens = np.maximum(seen["tokens"].to_numpy(), 1)
    best = np.array([max((p["total"] for p in own), default=0.0) for own in seen["passages"].to_pylist()])
    # The likeliest location of a Gumbel law of known scale, from the clean texts' best totals.
    level = -math.log(np.mean(np.exp(np.log(tokens) - model.rate * best)[~toxic]))
    model = replace(model, level=level)
    evidence = np.array([sum(_evidence(p["total"], n, model) for p in own)
                         for own, n in zip(seen["passages"].to_pylist(), tokens)])
    slope, offset = _logistic(np.minimum(evidence, 50), toxic)
    return replace(model, slope=slope, offset=offset)


def _rate(weights: np.ndarray, share: np.ndarray) -> float:
    """The positive solution of E[exp(rate * weight)] = 1 for tokens of clean text."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = share @ np.exp(np.minimum(middle * weights, 500)) + (1 - share.sum()) * np.exp(middle * OTHER)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def _evidence(total: float, tokens: int, model: Model) -> float:
    """-ln of the chance that a clean text of so many tokens has a passage of this total."""
    above = model.rate * total - math.log(tokens) - model.level
    return above if above > 30 else -math.log(-math.expm1(-math.exp(-max(above, -5.0))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through 0/1 labels ``y``, with a small ridge."""
    a = np.stack([x, np.ones(len(x))], 1)
    w = np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(2), a.T @ (y - p) - 0.05 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def _segments(at: list[int], weights: list[float]) -> list[tuple[int, int, float]]:
    """Every maximal segment (first token, last token, total), given the positive tokens.

    Each segment remembers the nearest one before it that starts from a lower running total,
    so the search for one to merge with skips those between: linear time overall.
    """
    found: list[tuple[int, int, float, float, int]] = []
    running, before = 0.0, -1
    for place, weight in zip(at, weights):
        low = running + OTHER * (place - before - 1)
        first, high = place, low + weight
        running, before = high, place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        found.append((first, place, low, high, j))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def passages(text: Column, model: Model) -> Column:
    """struct(tokens, passages): a text's length in words and its maximal toxic segments.

    A passage has its first and last word, counted from 0, and the total of its weights.
    """
    @F.arrow_udf("tokens long, passages array<struct<first: long, last: long, total: double>>")
    def find(texts: pa.Array) -> pa.Array:
        marked = np.zeros(1 << 20, bool)
        marked[model.features & np.uint64((1 << 20) - 1)] = True
        tokens, counts, flat = [np.zeros(0, np.int64)], [], []
        for part in slices(texts):
            words, stems, rows = _features(part)
            weight = np.zeros(len(words))
            for own in (words, stems):
                maybe = np.flatnonzero(marked[own & np.uint64((1 << 20) - 1)])
                place = np.minimum(np.searchsorted(model.features, own[maybe]), len(model.features) - 1)
                hit = model.features[place] == own[maybe] if len(maybe) else maybe
                maybe, place = maybe[hit], place[hit]
                weight[maybe] = np.maximum(weight[maybe], model.weights[place])
            at = np.flatnonzero(weight)
            cuts = np.searchsorted(at, rows)
            for row in range(len(part)):
                lo, hi = cuts[row], cuts[row + 1]
                own = _segments((at[lo:hi] - rows[row]).tolist(), weight[at[lo:hi]].tolist()) if hi > lo else []
                counts.append(len(own))
                flat += own
            tokens.append(np.diff(rows))
        first, last, total = (np.array(x) for x in zip(*flat)) if flat else (np.zeros(0),) * 3
        each = pa.StructArray.from_arrays(
            [pa.array(first.astype(np.int64)), pa.array(last.astype(np.int64)), pa.array(total.astype(float))],
            ["first", "last", "total"])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(tokens)), lists(each, np.append(0, np.cumsum(counts)))],
            ["tokens", "passages"])

    return find(text)


def toxicity(found: Column, model: Model) -> Column:
    """The probability that a text is toxic, from its ``passages``; without any it is low, not null."""
    tokens = F.greatest(found["tokens"], F.lit(1)).cast("double")
    above = lambda p: model.rate * p["total"] - F.log(tokens) - model.level
    chance = lambda p: -F.expm1(-F.exp(-F.greatest(above(p), F.lit(-5.0))))
    evidence = F.aggregate(
        found["passages"], F.lit(0.0),
        lambda sum_, p: sum_ + F.when(above(p) > 30, above(p)).otherwise(-F.log(chance(p))))
    return 1 / (1 + F.exp(-(model.slope * F.least(evidence, F.lit(50.0)) + model.offset)))
