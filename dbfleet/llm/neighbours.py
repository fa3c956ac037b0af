"""Nearest neighbours by counting collisions of random projections.

Every vector is projected on a number of random directions, and each direction
keeps its projections as one sorted array.  For a query and a radius, the vectors
within a window around the query's own projection collide with it; near vectors
do so in most directions.  Those with enough collisions are verified by their
true distance.  The radius grows by a factor, which widens the same windows, until
as many verified vectors as wanted lie within it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.llm.tables import stored

#: Queries and vectors that one task compares at most, about.
QUERIES, VECTORS = 1_000, 20_000


def collision_search(points: np.ndarray, queries: np.ndarray, k: int, directions: int = 48,
                     width: float = 2.72, share: float = 0.68, growth: float = 1.25,
                     seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and distances of the points verified last:
    at least the ``k`` nearest found, unless there are fewer points."""
    k = min(k, len(points))
    lines = np.random.default_rng(seed).standard_normal((points.shape[1], directions))
    projected = points @ lines
    order = np.argsort(projected, axis=0, kind="stable").T.copy()
    arrays = np.take_along_axis(projected.T, order, axis=1)
    own = queries @ lines
    # The smallest radius worth a look: a typical distance between projections k apart.
    gap = arrays[:, min(k, len(points) - 1):] - arrays[:, :len(points) - min(k, len(points) - 1)]
    start = max(float(np.median(gap)), 1e-9 * float(np.abs(arrays).max() + 1e-300))
    out = []
    for query, line in zip(queries, own, strict=True):
        radius, seen = start, np.zeros(len(points), bool)
        distance = np.full(len(points), np.inf)
        while True:
            low = [a.searchsorted(x - width * radius / 2) for a, x in zip(arrays, line, strict=True)]
            high = [a.searchsorted(x + width * radius / 2, "right") for a, x in zip(arrays, line, strict=True)]
            if sum(high) - sum(low) >= share * directions * k:
                hits = np.bincount(np.concatenate([o[a:b] for o, a, b in zip(order, low, high, strict=True)]),
                                   minlength=len(points))
                new = np.flatnonzero((hits >= share * directions) & ~seen)
                seen[new] = True
                distance[new] = np.sqrt(((points[new] - query) ** 2).sum(axis=1))
                if (distance <= radius).sum() >= k or seen.all():
                    break
            radius *= growth
        found = np.flatnonzero(np.isfinite(distance))
        out.append((found, distance[found]))
    return out


def _usable(vector: Column) -> Column:
    """Neither NULL nor empty or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each vector for which ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``: rank from 1, score the Euclidean
    distance in double precision, equal ones by smaller id.  Vectors that are
    NULL, empty or zero or hold NULL or non-finite components take no part, and
    vectors of different length are not compared.  With fewer than ``k`` others all
    are returned.  A repeated id is one vector of its own per row, but never a
    neighbour of itself.

    Queries meet all vectors in blocks of bounded size; each block searches its
    own sorted arrays and returns its ``k`` nearest.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = stored(vectors.select(F.col(id_column).alias("vec_id"), vector.alias("vector"),
                                 F.coalesce(is_query, F.lit(False)).alias("asks"),
                                 F.monotonically_increasing_id().alias("row"))
                  .where(_usable(F.col("vector"))), "vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-n // VECTORS)), max(1, -(-asking // QUERIES))
    block = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    size = F.size("vector").alias("size")
    points = rows.select("vec_id", "vector", size, block(row_blocks).alias("part"), every(query_blocks).alias("block"))
    queries = rows.where("asks").select("row", "vec_id", "vector", size, every(row_blocks).alias("part"),
                                        block(query_blocks).alias("block"))

    def search(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(points):
            ids = points["vec_id"].to_numpy()
            found = collision_search(np.stack(points["vector"]), np.stack(queries["vector"]),
                                     k + int(pd.Series(ids).value_counts().iloc[0]))
            for row, query, (at, distance) in zip(queries["row"], queries["vec_id"], found, strict=True):
                other = ids[at] != query
                best = np.lexsort((ids[at][other], distance[other]))[:k]
                parts.append(pd.DataFrame({"row": row, "query_id": query, "vec_id": ids[at][other][best],
                                           "score": distance[other][best]}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=["row", "query_id", "vec_id", "score"])

    keys = ["size", "part", "block"]
    found = queries.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInPandas(
        search, "row bigint, query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
