"""k-means on bit planes against plain whole-number arithmetic. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm.clustering import cluster_vectors, dot_products, from_planes, to_planes

SCHEMA = "vec_id long, embedding array<float>, components string, cluster string"


def test_planes_give_exact_products_and_come_back():
    numbers = np.random.default_rng(1).integers(-(2**20), 2**20, (50, 64))
    numbers[0], numbers[1] = -(2**20), 2**20 - 1
    words = to_planes(numbers, 21)
    assert (from_planes(words) == numbers).all()
    for row in range(3):
        assert (dot_products(words, words[row]) == numbers @ numbers[row]).all()


def plain(vectors, starts, rounds):
    numbers = np.floor(1024 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64)
    centers = numbers[starts].copy()
    for number in range(rounds + 1):
        apart = ((numbers[:, None] - centers[None]) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        if number < rounds:
            for c in set(cluster):
                centers[c] = numbers[cluster == c].sum(axis=0) // (cluster == c).sum()
    return cluster, apart.min(axis=1), centers


def test_clusters_match_plain_arithmetic(spark):
    draw = np.random.default_rng(7)
    vectors = [(draw.normal(i % 5, 0.4, 64) * draw.choice([-1, 1])).tolist() for i in range(300)]
    vectors += [vectors[0]] * 100 + [vectors[1]]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * 63, [1.0] * 65, [nan] + [0.0] * 63, [inf] + [0.0] * 63, [None] + [0.0] * 63]
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors + odd)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id"), clusters=6, rounds=4)
    cluster, distance, centers = plain(vectors, list(range(6)), 4)
    expected = {
        i: (c, d, distance[cluster == c].sum(), distance.sum(), centers[c].tolist())
        for i, (c, d) in enumerate(zip(cluster, distance))
    }
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == expected


def test_few_vectors_or_none(spark):
    rows = spark.createDataFrame([(1, [0.5] * 64, None, None), (1, [0.5] * 64, None, None)], SCHEMA)
    got = cluster_vectors(rows, F.col("vec_id")).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in got] == [(0, 0, 0)] * 2
    assert cluster_vectors(rows.limit(0), F.col("vec_id")).count() == 0


def test_too_large_components_are_refused(spark):
    rows = spark.createDataFrame([(1, [1e9] * 64, None, None)], SCHEMA)
    with pytest.raises(ValueError, match="bits"):
        cluster_vectors(rows, F.col("vec_id"))
