"""Bounded k-means equals the plain algorithm that computes every distance."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankwright.llm import centroids


def plain(rows, k=16, rounds=3, seed=1):
    """(vec_id, cluster, distance) per row in Python integers, and the centroids."""
    ranked = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(v) for _, v in ranked[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in rows]
        for c in range(len(centres)):
            members = [v for (_, v), o in zip(rows, own, strict=True) if o == c]
            if members:
                centres[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return sorted((i, *reversed(nearest(v))) for i, v in rows), centres


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<int>").repartition(3)


def check(spark, rows, **options):
    got, centres = centroids.cluster_vectors(frame(spark, rows), **options)
    want, places = plain(rows, **options)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert centres.tolist() == places


def test_small_table(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    kept = centroids.integer_vectors(table, "embedding", 64, 64)
    rows = [(r.vec_id, list(r.embedding)) for r in kept.select("vec_id", "embedding").collect()]
    source = {r.vec_id: r.embedding for r in table.collect()}
    assert all(v == [math.floor(64 * x) for x in source[i]] for i, v in rows)
    check(spark, rows)


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_ties_and_repeats(spark, rounds):
    """Made-up vectors on a coarse grid, so that many distances tie; some rows and ids repeat."""
    rng = np.random.default_rng(rounds)
    rows = [(int(i // 2), rng.integers(-3, 4, 5).tolist()) for i in range(300)]
    check(spark, rows + rows[:40], k=7, rounds=rounds, seed=3)


def test_fewer_vectors_than_centroids(spark):
    check(spark, [(1, [0, 5]), (2, [3, -5]), (3, [2**26 - 1, -(2**26) + 1])])


def test_bounds_spare_work():
    rng = np.random.default_rng(5)
    centres = rng.integers(-1000, 1000, (8, 6))
    points = centres[rng.integers(0, 8, 2000)] + rng.integers(-20, 20, (2000, 6))
    cluster, seen, known = np.full(2000, -1), np.full(2000, -1), np.zeros((2000, 8), np.int64)
    history = [centres]
    assert centroids.reassign(points, cluster, seen, known, history) == 2000
    # There and back: the whole displacement is small though the moves are not.
    for step in (300, 3):
        history.append(centres + step)
    assert centroids.reassign(points, cluster, seen, known, history) < 20
    assert (cluster == centroids.squared_distances(points, history[-1]).argmin(axis=1)).all()


def test_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.01]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [1.0, -inf]), (8, [1e30, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    kept = centroids.integer_vectors(df, "embedding", 2, 64)
    assert [tuple(r) for r in kept.collect()] == [(1, [32, -1], "x")]
    assert centroids.cluster_vectors(kept)[0].count() == 1
    assert centroids.cluster_vectors(kept.limit(0))[0].count() == 0
