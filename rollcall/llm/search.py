"""Exact top-k search by inner product.

Vectors are cut into blocks from the longest to the shortest, and queries into
blocks of their own.  The block of longest vectors gives each query a first
k-th best score.  A block whose vectors are all too short to reach it, by the
Cauchy-Schwarz inequality, is never read for that query.  Within a block,
vectors are rotated so that their first few components hold most of their
length; the inner product of those plus the product of the remaining lengths
bounds the score, and only vectors that can still enter the list are scored in
full, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rollcall.sources.tables import shared_dir

# Vectors and queries in a block, about.
VECTORS, QUERIES = 4096, 1024
# Vectors from which the rotation is derived; it only affects speed.
SAMPLE = 4096
_STEP = 1024


def _blocks(rows: DataFrame, size: int, ranges: int) -> DataFrame:
    """(block, reach, ids, vectors): ``rows`` of (id, v, length) in blocks of about ``size``, by length."""
    inner = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(rows.approxQuantile("length", inner, 0.1 / ranges))) if inner else []
    if cuts:
        placed = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="length",
                            outputCol="range").transform(rows)
    else:
        placed = rows.withColumn("range", F.lit(0.0))
    # Vectors of one length all fall into one range, so large ranges are split once more by id.
    parts = placed.groupBy("range").agg(F.ceil(F.count(F.lit(1)) / (2 * size)).alias("parts"))
    return (placed.join(F.broadcast(parts), "range")
            .groupBy("range", F.pmod(F.xxhash64("id", "v"), F.col("parts")).alias("part"))
            .agg(F.max("length").alias("reach"), F.collect_list("id").alias("ids"), F.collect_list("v").alias("vectors"))
            .select(F.xxhash64("range", "part").alias("block"), "reach", "ids", "vectors"))


def _matrix(vectors: pa.ListScalar, width: int) -> np.ndarray:
    """Whole-number vectors as rows of ``width``; shorter ones end in zeros."""
    rows = vectors.values
    sizes = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating-point units do the work where they can't round."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of each query's ``k`` best entries, in order of query, falling score and id."""
    order = np.lexsort((ids, -score, query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[rank < k]


def _search(own: np.ndarray, own_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the best ``k`` vectors for each query that reach its ``floor``."""
    lead = max(1, own.shape[1] // 4)
    q, x = own @ turn, vectors @ turn
    length = np.linalg.norm(x, axis=1)
    order = np.argsort(-length, kind="stable")
    rest = lambda m: np.linalg.norm(m[:, lead:], axis=1)
    q_rest, q_length = rest(q), np.linalg.norm(q, axis=1)
    floor = floor.astype(float)
    found = [np.zeros(0, np.int64)] * 3
    for begin in range(0, len(order), _STEP):
        part = order[begin:begin + _STEP]
        slack = 0.5 + 1e-9 * q_length[:, None] * length[part]
        if not (q_length * length[part[0]] + slack.max() >= floor).any():
            break
        bound = q[:, :lead] @ x[part, :lead].T + q_rest[:, None] * rest(x[part]) + slack
        may = (bound >= floor[:, None]) & (own_ids[:, None] != ids[part])
        some = np.flatnonzero(may.any(0))
        score = _products(own, vectors[part[some]])
        row, column = np.nonzero(may[:, some] & (score >= floor[:, None]))
        found = [np.concatenate(pair) for pair in
                 zip(found, (row, ids[part[some[column]]], score[row, column]))]
        keep = _best(found[0], found[2], found[1], k)
        found = [f[keep] for f in found]
        full = np.flatnonzero(np.bincount(found[0], minlength=len(own)) == k)
        last = np.searchsorted(found[0], full, "right") - 1
        floor[full] = np.maximum(floor[full], found[2][last])
    return tuple(found)


def top_products(vectors: DataFrame, is_query: str, k: int = 20, key: str = "vec_id",
                 vector: str = "vector") -> DataFrame:
    """(query_id, rank, <key>, score): each query's ``k`` vectors of highest inner product.

    ``vector`` is an array of whole numbers and ``is_query`` a condition that picks the queries
    among the rows.  Ties go to the smaller key.  Rows with the query's own key are not its
    candidates; with fewer than ``k`` others, all are returned.  Rows with a null key or vector, or a
    null component, take no part.  Shorter vectors count as ending in zeros.  A row written twice
    is two candidates but one query.
    """
    shared_dir(vectors.sparkSession)
    # Products of components are summed in floating point, which only blocks and bounds depend on.
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()
                          & F.forall(vector, lambda x: x.isNotNull()))
            .select(F.col(key).alias("id"), F.col(vector).alias("v"), length.alias("length"),
                    F.expr(is_query).alias("asks")).checkpoint())
    count, asking, width = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("v"))).first()
    width = width or 1
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).agg(F.collect_list("v").alias("v")).toArrow()
    few = _matrix(sample["v"][0], width).astype(float) if count else np.zeros((0, width))
    turn = np.linalg.svd(few.T @ few)[0]

    blocks = _blocks(rows.drop("asks"), VECTORS, -(-count // VECTORS) or 1).checkpoint()
    asked = (rows.where("asks").select("id", "v").distinct()
             .groupBy(F.pmod(F.xxhash64("id", "v"), F.lit(-(-asking // QUERIES) or 1)).alias("group"))
             .agg(F.collect_list("id").alias("own_ids"), F.collect_list("v").alias("own")).checkpoint())

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                row = {name: batch[name][r] for name in batch.schema.names}
                own, ids = _matrix(row["own"], width), row["own_ids"].values.to_numpy()
                least = np.full(len(own), np.iinfo(np.int64).min)
                query, _, score = _search(own, ids, least, _matrix(row["vectors"], width),
                                          row["ids"].values.to_numpy(), turn, k)
                full = np.flatnonzero(np.bincount(query, minlength=len(own)) == k)
                least[full] = score[np.searchsorted(query, full, "right") - 1]
                size = np.linalg.norm(own.astype(float), axis=1)
                # A block must reach this length to matter to any query of the group.
                need = np.where(least > 0, least / np.maximum(size, 1e-9), -1.0).min(initial=np.inf)
                yield pa.RecordBatch.from_pydict(
                    {"group": [row["group"].as_py()], "floor": [least], "need": [need * (1 - 1e-9)]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                row = {name: batch[name][r] for name in batch.schema.names}
                ids = row["own_ids"].values.to_numpy()
                query, found, score = _search(
                    _matrix(row["own"], width), ids, row["floor"].values.to_numpy(),
                    _matrix(row["vectors"], width), row["ids"].values.to_numpy(), turn, k)
                yield pa.RecordBatch.from_pydict(
                    {"group": np.full(len(query), row["group"].as_py()), "nth": query, "query_id": ids[query],
                     key: found, "score": score})

    longest = blocks.orderBy(F.desc("reach"), "block").limit(1).select("ids", "vectors")
    first = (asked.crossJoin(F.broadcast(longest))  # one row: a block
             .mapInArrow(floors, "group long, floor array<long>, need double").checkpoint())
    pairs = first.join(blocks.select("block", "reach"), F.col("reach") >= F.col("need")).select("group", "floor", "block")
    scored = (pairs.join(asked, "group").join(blocks, "block")
              .select("group", "own_ids", "own", "floor", "ids", "vectors")
              .mapInArrow(search, f"group long, nth long, query_id long, {key} long, score long"))
    order = Window.partitionBy("group", "nth").orderBy(F.desc("score"), key)
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
