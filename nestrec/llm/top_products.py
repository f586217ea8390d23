"""Exact top-k search by inner product with bounds from segment means and deviations.

A vector is cut into segments. From the means and deviations of two vectors' segments follows the
most their inner product can be: a segment adds at most its length times the product of means
plus the product of deviations. Coarse segments rule out most candidates, finer ones most of the
rest, and only survivors are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (2, 8)           # segments per vector at each resolution, coarse to fine
BLOCK_ROWS = 32768          # candidates per block
QUERY_ROWS = 2048           # queries per block
BOUNDED_AT_ONCE = 64        # queries whose coarse bounds are held at once


def bounds(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment, its mean and its deviation, each times the root of its length.

    The dot product of two such rows is at least the inner product of the vectors themselves.
    """
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    return np.concatenate([np.sqrt(p.shape[1]) * np.stack([p.mean(axis=1), p.std(axis=1)], axis=1) for p in parts], axis=1)


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest inner products of each query, ties to the smaller id, its own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    (coarse_queries, coarse_vectors), *finer = [(bounds(queries, s), bounds(vectors, s)) for s in SEGMENTS]
    own_from, own_to = (np.searchsorted(ids, query_ids, side) for side in ("left", "right"))
    found = []
    for i in range(len(query_ids)):
        if i % BOUNDED_AT_ONCE == 0:
            coarse = coarse_queries[i:i + BOUNDED_AT_ONCE] @ coarse_vectors.T
        most = coarse[i % BOUNDED_AT_ONCE]
        most[own_from[i]:own_to[i]] = -np.inf
        others = len(ids) - (own_to[i] - own_from[i])
        if others > k:
            first = np.argpartition(most, len(ids) - k)[len(ids) - k:]
            floor = (vectors[first] @ queries[i]).min()
            left = np.flatnonzero(most >= floor - 1e-6 * (1 + abs(floor)))
            for of_queries, of_vectors in finer:
                left = left[of_vectors[left] @ of_queries[i] >= floor - 1e-6 * (1 + abs(floor))]
        else:
            left = np.flatnonzero(most > -np.inf)
        scores = vectors[left] @ queries[i]
        top = np.argsort(-scores, kind="stable")[:k]
        found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[left[top]], "score": scores[top].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_products(vectors: DataFrame, is_query: str, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20,
                 scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that meets the condition ``is_query``.

    Components are first turned into whole numbers, floor(scale * x), so scores are exact. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a query with
    fewer than ``k`` others gets them all. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows with a null id; vectors of different lengths are not compared; repeated rows
    count once. An empty table gives an empty result.

    Queries and candidates are dealt into blocks and every pair of blocks is searched on its own,
    so no task holds more than two blocks whatever the table's size; only the best of each block
    are shuffled again.
    """
    whole = vectors.select(F.col(vec_id).cast("long").alias("id"), F.expr(is_query).alias("asks"), F.transform(
        F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale)).alias("vector"), F.col(vector).alias("given")).where(
        F.col("id").isNotNull() & F.col("given").isNotNull() & F.forall(
            F.col("given").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        "id", "asks", "vector", F.size("vector").alias("width")).distinct()
    rows = vectors.count()
    across, down = 1 + rows // BLOCK_ROWS, 1 + vectors.where(is_query).count() // QUERY_ROWS

    def dealt(own: int, other: int, names: tuple[str, str]) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return whole.withColumn(names[0], F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")).withColumn(
            names[1], F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
    asked = dealt(down, across, ("down", "across")).where("asks").select("width", "down", "across", "id", "vector")
    stock = dealt(across, down, ("across", "down")).select("width", "down", "across", "id", "vector")

    def search(asked: pd.DataFrame, stock: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stock.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best(asked["id"].to_numpy(), np.stack(asked["vector"]).astype(np.float64),
                    stock["id"].to_numpy(), np.stack(stock["vector"]).astype(np.float64), k)
    cell = ["width", "down", "across"]
    found = asked.groupBy(cell).cogroup(stock.groupBy(cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
