"""Neighbour search against all distances, on invented vectors."""

import numpy as np
from pyspark.sql import functions as F

from dbfleet.llm.neighbours import nearest_neighbours


def test_neighbours_equal_all_distances(spark):
    random = np.random.default_rng(2)
    centers = random.standard_normal((8, 24)) * 2
    vectors = (centers[random.integers(0, 8, 1200)] + random.standard_normal((1200, 24)) * 0.6).tolist()
    vectors[7] = vectors[3] = vectors[0]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    rows = nearest_neighbours(table, F.col("vec_id") % 100 == 0, 10).collect()
    data, right = np.array(vectors), 0
    assert {r.query_id for r in rows} == set(range(0, 1200, 100)) and len(rows) == 120
    for q in range(0, 1200, 100):
        distance = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1200), distance))[:10].tolist()
        right += len(set(best) & {r.vec_id for r in rows if r.query_id == q})
    assert right >= 0.9 * 120
    first = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == 0)[:2]
    assert first == [(1, 3, 0.0), (2, 7, 0.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_fewer_vectors_than_wanted_are_all_returned(spark):
    few = [(0, [1.0, 2.0]), (1, [1.0, 3.0]), (2, [4.0, 2.0]), (100, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(few, "vec_id bigint, embedding array<double>")
    rows = nearest_neighbours(table, F.col("vec_id") % 100 == 0, 10).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 1.0), (0, 2, 2, 3.0)]
