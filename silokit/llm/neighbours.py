"""Nearest neighbours by a hash-prefix forest.

Each vector gets one long hash string per tree: the sides of random hyperplanes on which it lies.
A tree is the sorted array of these strings. A query descends in every tree to the longest prefix
that it shares with any vector, then all trees ascend together, one character at a time, until the
vectors under the shared prefixes are enough; these are compared by their inner product.

The forest is dealt into shards of bounded size, and every query visits every shard, whose nearest
are merged. So a hot group of equal vectors is spread over the shards, and each task holds one
shard and one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silokit.llm.tables import read

TREES, BITS = 16, 32
SHARD_VECTORS, BLOCK_QUERIES = 16_384, 4_096
#: Share of a shard's vectors that must lie under the shared prefixes, counted once for each tree.
#: Directions of many equal dimensions are nearly orthogonal, so that prefixes tell little about
#: them; a recall of 0.9 on such vectors needs most of the shard.
CANDIDATE_SHARE = 4.0
QUERY_STEP = 256


class Forest:
    """Sorted hash strings, as unsigned numbers, of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], TREES * BITS))
        self._planes, self.vectors = planes, vectors
        hashes = self.hashes(vectors)
        self._order = np.argsort(hashes, axis=1, kind="stable")
        self._sorted = np.take_along_axis(hashes, self._order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """One number per tree (rows) and vector (columns)."""
        sides = (vectors @ self._planes > 0).reshape(len(vectors), TREES, BITS)
        return (sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def _ranges(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the sorted entries that share a prefix of the given length."""
        free = (np.int64(1) << (BITS - length)) - 1
        low = np.stack([np.searchsorted(s, h) for s, h in zip(self._sorted, hashes & ~free)])
        high = np.stack([np.searchsorted(s, h, "right") for s, h in zip(self._sorted, hashes | free)])
        return low, high

    def candidates(self, queries: np.ndarray, enough: float, least: int) -> np.ndarray:
        """For each query (rows) which vectors lie under prefixes it shares, at least ``enough``
        of them counted in every tree and ``least`` different ones, or all vectors."""
        hashes = self.hashes(queries)
        length = np.full(len(queries), BITS)
        low, high = self._ranges(hashes, length)
        while (short := ((high - low).sum(axis=0) < enough) & (length > 0)).any():
            length = length - short
            low, high = self._ranges(hashes, length)
        found = np.zeros((len(queries), len(self.vectors)), bool)
        few = np.ones(len(queries), bool)
        while few.any():
            for order, lows, highs in zip(self._order, low, high):
                for q in np.flatnonzero(few):
                    found[q, order[lows[q]:highs[q]]] = True
            few = found.sum(axis=1) < min(least, len(self.vectors))
            length = length - few
            low, high = self._ranges(hashes, length)
        return found


def _nearest_in_shard(shard: pd.DataFrame, queries: pd.DataFrame, k: int, share: float) -> Iterator[pd.DataFrame]:
    ids, vectors = shard["vec_id"].to_numpy(), np.stack(shard["vector"].to_numpy())
    forest = Forest(vectors)
    for start in range(0, len(queries), QUERY_STEP):
        part = queries.iloc[start:start + QUERY_STEP]
        own, q = part["query_id"].to_numpy(), np.stack(part["vector"].to_numpy())
        scores = np.where(forest.candidates(q, share * len(ids), k + 1) & (own[:, None] != ids), q @ vectors.T, -np.inf)
        most = min(k, len(ids)) - 1
        # a matrix product may round equal vectors differently, so ties are settled row by row
        limit = -np.partition(-scores, most, axis=1)[:, most] - 1e-9 * (np.abs(q).sum(axis=1) + 1)
        row, col = np.nonzero((scores >= limit[:, None]) & np.isfinite(scores))
        exact = (q[row] * vectors[col]).sum(axis=1)
        best = np.lexsort((ids[col], -exact, row))
        row, col, exact = row[best], col[best], exact[best]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        yield pd.DataFrame({"query_id": own[row], "vec_id": ids[col], "score": exact})[rank < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` nearest found of (``vec_id``, ``vector``) for each (``query_id``, ``vector``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller ``vec_id``. A vector of the query's own id is no candidate.
    Ids must be unique and vectors of one length; see ``usable``.
    """
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def cell(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat([none, *_nearest_in_shard(shard, block, k, share)]) if len(shard) and len(block) else none

    found = (index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(cell, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def usable(embeddings: DataFrame) -> DataFrame:
    """(``vec_id``, ``vector``) of double, without vectors that are null, empty or zero or hold null or
    non-finite components, and without rows that lack an id. Of rows with one id, the smallest
    vector stays."""
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (embeddings.where("vec_id is not null").select("vec_id", vector.alias("vector"))
            .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = usable(read(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"))
