"""Centroid clustering in whole numbers, with few comparisons for blocks of alike vectors.

Vectors are put in the order of a Hilbert curve and read in blocks. The least
and greatest value of each component in a block form a box. A centroid that is
farther from all of the box than another one is from its farthest corner can't
be the nearest to any vector of the block; the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.llm.curve import curve_place
from changewatch.session import shared_dir

BLOCK, CURVE_AXES = 128, 8


class Clusters(NamedTuple):
    """``members`` has the input's key, ``cluster`` and ``distance``; ``centroids`` a row for each cluster."""

    members: DataFrame
    centroids: DataFrame


def candidates(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of all centroids that may be nearest to a vector of the block, in ascending order."""
    low, high = block.min(axis=0), block.max(axis=0)
    least = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    most = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((least**2).sum(axis=1) <= (most**2).sum(axis=1).min())


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and the squared distance; ties go to the smaller number."""
    cluster, distance = np.empty(len(vectors), np.int32), np.empty(len(vectors), np.int64)
    largest = int(np.abs(vectors).max(initial=0)) + int(np.abs(centroids).max(initial=0))
    kind = np.float64 if largest**2 * vectors.shape[1] < 2**52 else np.int64  # floats are exact up to there, and faster
    for start in range(0, len(vectors), BLOCK):
        block = vectors[start : start + BLOCK]
        near = candidates(block, centroids)
        own, other = block.astype(kind), centroids[near].astype(kind)
        found = (own**2).sum(axis=1)[:, None] - 2 * (own @ other.T) + (other**2).sum(axis=1)
        best = found.argmin(axis=1)
        cluster[start : start + BLOCK], distance[start : start + BLOCK] = near[best], found[np.arange(len(block)), best]
    return cluster, distance


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Members, summed distances and summed vectors of each cluster that has any; summed up in each task first."""
    count, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, spread, sums = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch)
                cluster, distance = nearest(matrix, centroids)
                order = np.argsort(cluster, kind="stable")
                present, first = np.unique(cluster[order], return_index=True)
                members += np.bincount(cluster, minlength=count)
                spread[present] += np.add.reduceat(distance[order], first)
                sums[present] += np.add.reduceat(matrix[order], first, axis=0)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(members[used]), pa.array(spread[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "members", "spread", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster bigint, members bigint, spread bigint, sums array<bigint>")
    whole = parts.groupBy("cluster").agg(F.sum("members"), F.sum("spread"), F.array(*[F.sum(F.col("sums")[k]) for k in range(size)]))
    return {row[0]: (row[1], row[2], row[3]) for row in whole.collect()}


def cluster_vectors(vectors: DataFrame, size: int, clusters: int, rounds: int, start: Column, key: str = "vec_id", vector: str = "vector") -> Clusters:
    """Deal vectors of whole numbers to ``clusters`` centroids in ``rounds`` rounds of exact k-means.

    The first centroids are the vectors with the least value of ``start``, in that
    order; rows where it is null can't be among them. Each round moves every
    centroid that has members to their mean, rounded down. Vectors that are null,
    hold a null or have another number of components than ``size`` take no part.
    Repeated rows count as often as they occur. With fewer vectors than
    ``clusters`` there are fewer centroids, without any there are no rows.
    ``centroids`` has ``cluster``, ``centroid``, ``members``, ``inertia``, the
    summed squared distance, and ``total_inertia``, that of all clusters. Sums and squared distances must fit 64 bits.
    """
    shared_dir(vectors.sparkSession)
    whole = F.col(f"`{vector}`")
    usable = vectors.where((F.size(whole) == size) & ~F.exists(whole, lambda x: x.isNull()))
    usable = usable.select(F.col(f"`{key}`").alias("key"), whole.cast("array<bigint>").alias("vector"), start.alias("start"))
    first = np.array([row.vector for row in usable.where("start is not null").orderBy("start", "vector").limit(clusters).collect()], np.int64)
    schema = "cluster int, centroid array<bigint>, members bigint, inertia bigint, total_inertia bigint"
    if not len(first):
        members = usable.where("false").select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return Clusters(members, vectors.sparkSession.createDataFrame([], schema))
    spread = usable.select(F.posexplode("vector")).groupBy("pos").agg(F.var_pop("col").alias("spread"))
    widest = [row.pos for row in spread.orderBy(F.desc("spread"), "pos").limit(CURVE_AXES).collect()]
    axes = usable.select("key", "vector", *[F.col("vector")[k].alias(f"a{k}") for k in widest])
    placed = axes.withColumn("curve", curve_place(axes, [f"a{k}" for k in widest])).select("key", "vector", "curve")
    ordered = placed.repartitionByRange("curve", F.xxhash64("key")).sortWithinPartitions("curve").select("key", "vector").checkpoint()

    centroids = first
    for _ in range(rounds):
        moved = centroids.copy()
        for number, (count, _, sums) in _totals(ordered, centroids).items():
            moved[number] = [total // count for total in sums]
        centroids = moved
    totals = _totals(ordered, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch["key"], pa.array(cluster), pa.array(distance)], names=[key, "cluster", "distance"])

    kind = ordered.schema["key"].dataType.simpleString()
    members = ordered.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance bigint")
    total = sum(spread for _, spread, _ in totals.values())
    rows = [(number, centroid.tolist(), *totals.get(number, (0, 0))[:2], total) for number, centroid in enumerate(centroids)]
    return Clusters(members, vectors.sparkSession.createDataFrame(rows, schema))
