"""Approximate nearest neighbours by cosine with a forest of sorted hash strings.

Each tree gives a vector a string of hash bits: on which side of random hyperplanes it lies.  The strings of a
block of vectors are kept sorted, so that all that share a prefix stand together.  A query descends to its
longest match in every tree, then ascends in all trees at once, shortening the prefix until enough
candidates share it.  Their exact cosines decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from buildledger.llm.common import prepare

HASH_BITS = 64


class PrefixForest:
    """Sorted arrays of hash strings, one for each tree, over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.planes = np.random.default_rng(seed).standard_normal((trees, HASH_BITS, vectors.shape[1]))
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.packbits(vectors @ p.T > 0, axis=1).view(">u8")[:, 0].astype(np.uint64) for p in self.planes])

    def ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, where the candidates start and end in the sorted array.

        All trees use the same prefix length: the longest at which they hold ``wanted`` candidates together.
        """
        hashes = self.hashes(queries)
        low, high = np.zeros(hashes.shape, np.int64), np.full(hashes.shape, self.sorted.shape[1])
        short, long = np.zeros(len(queries), int), np.full(len(queries), HASH_BITS + 1)
        while (long - short > 1).any():
            length = (short + long) // 2
            rest = np.where(length == 0, ~np.uint64(0), ~np.uint64(0) >> np.minimum(length, 63).astype(np.uint64))
            rest = np.where(length >= HASH_BITS, np.uint64(0), rest)
            a = np.stack([np.searchsorted(s, h & ~rest, "left") for s, h in zip(self.sorted, hashes)])
            b = np.stack([np.searchsorted(s, h | rest, "right") for s, h in zip(self.sorted, hashes)])
            enough = ((b - a).sum(axis=0) >= wanted) & (length > short)
            low, high = np.where(enough, a, low), np.where(enough, b, high)
            short, long = np.where(enough, length, short), np.where(enough, long, np.minimum(long, np.maximum(length, short + 1)))
        return low, high


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 trees: int, wanted: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of a block's rows for each query, as (query, row, cosine); ties go to smaller ids.

    Equal vectors are indexed once with their ``k + 1`` smallest ids, which is all that a query can return.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, place = np.unique(vectors, axis=0, return_inverse=True)
    by_vector = np.argsort(place.ravel(), kind="stable")
    edges = np.searchsorted(place.ravel()[by_vector], np.arange(len(distinct) + 1))
    norms = np.sqrt((distinct * distinct).sum(axis=1))
    forest = PrefixForest(distinct, trees)
    low, high = forest.ranges(queries, wanted)
    found = []
    for q, (query_id, query) in enumerate(zip(query_ids, queries)):
        near = np.unique(np.concatenate([o[a:b] for o, a, b in zip(forest.order, low[:, q], high[:, q])]))
        scores = (distinct[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query * query).sum()))
        best = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1]) if len(near) > k + 1 else np.arange(len(near))
        own = [(-scores[n], i) for n in best for i in ids[by_vector[edges[near[n]]:edges[near[n] + 1]][:k + 1]] if i != query_id]
        found += [(query_id, i, -s) for s, i in sorted(own)[:k]]
    return found


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, trees: int = 12, wanted: int = 12_000,
                       block_rows: int = 10_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest other rows.

    ``is_query`` is a condition on the rows.  Rows are dealt to blocks of about ``block_rows``, each with a
    forest of its own, and queries to blocks as well; each pair of blocks is searched apart, and the best of
    all blocks remain.  ``wanted`` candidates are examined in each block, counted over all trees.

    Vectors that are missing, zero, or hold missing or non-finite numbers take no part, nor do rows without
    ``vec_id``.  Rows that repeat a ``vec_id`` with the same vector count once.
    """
    spark = vectors.sparkSession
    prepare(spark)
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.where(usable).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("query"))
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, query_blocks = max(1, -(-count // block_rows)), max(1, -(-asked // block_rows))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    items = rows.select("vec_id", "embedding", dealt(blocks).alias("block")).select("*", every(query_blocks).alias("query_block"))
    queries = rows.where("query").select("vec_id", "embedding", dealt(query_blocks).alias("query_block")).select("*", every(blocks).alias("block"))

    def search(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        asking = asking.drop_duplicates("vec_id")
        found = []
        if len(own) and len(asking):
            own = own.assign(size=own["embedding"].map(len))
            for size, same in own.groupby("size"):
                fitting = asking[asking["embedding"].map(len) == size]
                if len(fitting):
                    found += search_block(same["vec_id"].to_numpy(), np.stack(same["embedding"]).astype(float),
                                          fitting["vec_id"].to_numpy(), np.stack(fitting["embedding"]).astype(float), k, trees, wanted)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = (items.groupBy("block", "query_block").cogroup(queries.groupBy("block", "query_block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score")))
