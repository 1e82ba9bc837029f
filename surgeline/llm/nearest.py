"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors stand in shards, and in a shard in blocks of neighbours, each with the largest and
smallest value of every component. For a query, these give a bound on the score of anything in
a block. Blocks are scored from the highest bound down, through their own rows, until a bound
falls below the k-th best score so far: no other block can then change the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64


class BlockIndex:
    """The vectors of a shard in blocks, with the bounds of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # neighbours with the same strongest component have tight bounds together
        strongest = np.abs(vectors).argmax(1) if vectors.shape[1] else np.zeros(len(ids))
        sign = np.take_along_axis(vectors, strongest[:, None].astype(int), 1)[:, 0] if vectors.shape[1] else strongest
        order = np.lexsort((ids, sign, strongest))
        self.ids, self.vectors = ids[order], vectors[order]
        first = np.arange(0, len(ids), BLOCK)
        self.high = np.maximum.reduceat(self.vectors, first)
        self.low = np.minimum.reduceat(self.vectors, first)

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """``(-score, id)`` of the best ``k`` vectors other than ``own``, best first, ties to smaller ids."""
        bounds = np.maximum(query, 0) @ self.high.T + np.minimum(query, 0) @ self.low.T
        best: list[tuple[int, int]] = []
        for b in np.argsort(-bounds, kind="stable"):
            if len(best) == k and bounds[b] < -best[-1][0]:
                break
            rows = slice(b * BLOCK, (b + 1) * BLOCK)
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            useful = ids != own
            if len(best) == k:
                useful &= scores >= -best[-1][0]
            if useful.any():
                best = sorted([*best, *zip((-scores[useful]).tolist(), ids[useful].tolist())])[:k]
        return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), dtype=np.int64)
    for i, v in enumerate(column):
        v = v.values.to_numpy()
        out[i, : len(v)] = v
    return out


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if queries.num_rows and vectors.num_rows:
            width = max(len(v) for t in (queries, vectors) for v in t.column("vector"))
            index = BlockIndex(vectors.column("vec_id").to_numpy(), _matrix(vectors.column("vector"), width))
            for own, query in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("vector"), width)):
                found += [(own, i, -s) for s, i in index.search(query, own, k)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def quantized(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, every component times ``scale`` and rounded down.

    Rows without an id, null vectors and vectors with null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", vector.alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (array of long; a missing end counts as zeros).
    Ties go to the smaller ``vec_id``, and rows with the query's own id take no part. A query
    id that repeats is searched once, with its smallest vector; a repeated candidate row is
    found as often as it stands there. Queries meet vectors in blocks of bounded size: each set
    of ``query_rows`` queries visits each shard of ``shard_rows`` vectors once.
    """
    shards = -(-vectors.count() // shard_rows) or 1
    sets = -(-queries.count() // query_rows) or 1
    own_shard, own_set = (F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int") for n in (shards, sets))
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = asked.select("vec_id", "vector", own_set.alias("set"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    held = vectors.select("vec_id", "vector", own_shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("set"))
    found = (
        asked.groupBy("set", "shard")
        .cogroup(held.groupBy("set", "shard"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
