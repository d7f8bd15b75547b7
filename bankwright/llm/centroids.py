"""Exact k-means over integer vectors, with bounds that spare most distance computations.

Every vector keeps its distances to all centroids as of its last full look,
and the round of that look.  The centroids of every round are kept too, so a
stored distance is off by at most the norm of the centroid's whole displacement
since then; that is never more, and often much less, than the sum of its moves.
Where the loosened bounds still prove that the own centroid is the nearest,
nothing is computed; all other vectors are looked at again, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .frames import stored

# Components beyond this are refused: squared distances would not fit a long.
LARGEST = 2**26
# Slack for the rounding of square roots.
SLACK = 1e-6


def integer_vectors(vectors: DataFrame, vector: str, size: int, factor: int) -> DataFrame:
    """``vectors`` with ``vector`` as whole numbers floor(factor * x); rows without ``size`` finite components go.

    Null vectors, nulls and NaN inside them, infinities and components of
    2**26 or more in size after scaling are such rows.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(factor))))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * F.lit(float(factor))) < float(LARGEST), F.lit(False)))
    # NaN counts as larger than any number, so the comparison leaves it out.
    return vectors.where((F.size(vector) == size) & sound).withColumn(vector, scaled.cast("array<int>"))


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row per point and one column per centroid."""
    return (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * (points @ centroids.T)


def reassign(points: np.ndarray, cluster: np.ndarray, seen: np.ndarray, known: np.ndarray, history: list[np.ndarray]) -> int:
    """Bring ``cluster`` up to date with the last centroids of ``history``, in place; returns how many points were looked at.

    ``known`` holds each point's squared distances to the centroids of round
    ``seen``; both are renewed for the points whose bounds fail.  Round -1
    means never.  Ties go to the smaller centroid number.
    """
    now = history[-1]
    failed = seen < 0
    old = np.flatnonzero(~failed)
    if len(old):
        moved = np.array([np.sqrt(((now - then) ** 2).sum(axis=1)) for then in history])[seen[old]]
        distance = np.sqrt(known[old])
        rows = np.arange(len(old))
        upper = distance[rows, cluster[old]] + moved[rows, cluster[old]]
        lower = distance - moved
        lower[rows, cluster[old]] = np.inf
        failed[old] = lower.min(axis=1) <= upper * (1 + SLACK) + SLACK
    again = np.flatnonzero(failed)
    known[again] = squared_distances(points[again], now)
    cluster[again] = known[again].argmin(axis=1)
    seen[again] = len(history) - 1
    return len(again)


def _assigned(state: DataFrame, history: list[np.ndarray], vector: str) -> DataFrame:
    """``state`` after one assignment; ``before`` keeps the cluster that a vector had."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _points(batch.column(vector))
            before = batch.column("cluster").to_numpy()
            cluster, seen = before.astype(np.int64), batch.column("seen").to_numpy().astype(np.int64)
            known = _points(batch.column("known")) if (seen >= 0).all() else np.zeros((len(points), len(history[-1])), np.int64)
            reassign(points, cluster, seen, known, history)
            lengths = np.arange(len(points) + 1, dtype=np.int32) * known.shape[1]
            new = {
                "before": pa.array(before),
                "cluster": pa.array(cluster.astype(np.int32)),
                "seen": pa.array(seen.astype(np.int32)),
                "known": pa.ListArray.from_arrays(pa.array(lengths), pa.array(known.ravel())),
            }
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names=names)

    names = state.columns
    return state.mapInArrow(run, state.schema)


def _moved_sums(state: DataFrame, vector: str, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What the last assignment added to each cluster's number of vectors and to their sum, as Python integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            points = np.pad(_points(batch.column(vector)), ((0, 0), (0, 1)), constant_values=1) if batch.num_rows else None
            for column, sign in (("before", -1), ("cluster", 1)) if batch.num_rows else ():
                own = batch.column(column).to_numpy()
                for c in np.unique(own[own >= 0]):
                    total[c] += sign * points[own == c].sum(axis=0)
        c, d = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(d), pa.array(total[c, d])], names=["cluster", "place", "total"])

    parts = state.where("before <> cluster").select("before", "cluster", vector).mapInArrow(run, "cluster long, place long, total long")
    sums = np.zeros((k, size + 1), dtype=object)
    # At most one row per centroid and component.
    for c, d, total in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        sums[c, d] = int(total)
    return sums[:, size], sums[:, :size]


def cluster_vectors(
    vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", k: int = 16, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) for every vector, the final centroids).

    ``vector`` holds whole numbers, as many in each row.  The centroids start
    as the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``.  Each
    round assigns every vector to its nearest centroid and moves each centroid
    to the floor of its vectors' mean; one without vectors stays.  A last
    assignment follows.  ``distance`` is squared and exact.  Rows that repeat
    an id are clustered each for itself, and null ids come last among possible
    starts.  With fewer than ``k`` vectors there are as many centroids as
    vectors; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    state = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.col(vector).cast("array<int>").alias("point"),
        *(F.lit(-1).alias(c) for c in ("before", "cluster", "seen")),
        F.lit(None).cast("array<long>").alias("known"),
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = state.orderBy(order.asc_nulls_last(), "point").limit(k).select("point").collect()
    if not first:
        return state.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance")), np.zeros((0, 0), np.int64)
    history = [np.array([r.point for r in first], dtype=np.int64)]
    counts, sums = 0, 0
    for _ in range(rounds):
        state = stored(_assigned(state, history, "point"), "clusters")
        moved = _moved_sums(state, "point", *history[0].shape)
        counts, sums = counts + moved[0], sums + moved[1]
        mean = [[s // n for s in row] if n else old.tolist() for n, row, old in zip(counts, sums, history[-1], strict=True)]
        history.append(np.array(mean, dtype=np.int64))

    final = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = ((_points(batch.column("point")) - final[batch.column("cluster").to_numpy()]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], names=names)

    names = ["vec_id", "cluster", "distance"]
    last = _assigned(state, history, "point").select("vec_id", "cluster", "point")
    measured = last.mapInArrow(measure, last.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance")).schema)
    return stored(measured, "clustered-vectors"), final
