"""Exact top-k search by inner product, with pruning one block at a time.

Vectors and queries are dealt to cells: a bounded share of the vectors meets a
bounded group of queries, so any number of either fits. Inside a cell similar
vectors lie next to each other in short ranges. The greatest and least value of
each component bound what any vector of a range can score. Each query looks at
its most promising ranges first and stops once no bound reaches its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.llm.groups import whole_cells
from changewatch.llm.texts import ship_code

SHARE, GROUP, RANGE, PIVOTS = 16384, 4096, 128, 64


def whole_numbers(vector: Column, factor: int = 1024) -> Column:
    """``floor(factor * x)`` of each component; null where a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double")).cast("bigint")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists as rows; shorter ones end in zeros."""
    size = column.value_lengths().to_numpy()
    out = np.zeros((len(size), int(size.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy()
    return out


def best_in_cell(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best vectors other than itself, ties to the smaller id; missing ones have id -1."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float64 if largest < 2**52 else np.int64  # floats are exact up to there, and much faster
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    order = np.argsort((vectors @ vectors[:: max(1, len(vectors) // PIVOTS)].T).argmax(axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    edges = np.arange(0, len(ids), RANGE)
    bound = np.maximum(queries, 0) @ np.maximum.reduceat(vectors, edges).T + np.minimum(queries, 0) @ np.minimum.reduceat(vectors, edges).T
    turn = np.argsort(-bound, axis=1, kind="stable")
    least = np.iinfo(np.int64).min // 4
    scores = np.full((len(queries), k), least, np.int64)
    found = np.full((len(queries), k), -1, np.int64)
    running = np.arange(len(queries))
    for step in range(len(edges)):
        block = turn[running, step]
        open_ = bound[running, block] >= scores[running, -1]
        running, block = running[open_], block[open_]
        if not len(running):
            break
        for b in np.unique(block):
            own = running[block == b]
            near = slice(edges[b], edges[b] + RANGE)
            new = (queries[own] @ vectors[near].T).astype(np.int64)
            new_ids = np.broadcast_to(ids[near], new.shape)
            new = np.where(new_ids == query_ids[own, None], least, new)
            all_scores, all_ids = np.hstack([scores[own], new]), np.hstack([found[own], np.where(new == least, -1, new_ids)])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[own], found[own] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    return found, scores


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` vectors of greatest inner product with each query, among all vectors with another id.

    Both tables have a whole-number ``key`` and an array of whole numbers.
    Returns ``query_id``, ``rank`` from 1, the key and ``score``; ties go to the
    smaller key, and a query gets fewer rows if there are fewer vectors. Rows
    with a null key or vector take no part; a shorter vector counts as if it
    ended in zeros, and repeated rows are one. Scores must fit 64 bits.
    """
    ready = lambda frame: frame.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{vector}`").alias("vector")).where("id is not null and vector is not null").dropDuplicates(["id"])
    vectors, queries = ready(vectors), ready(queries)
    shares, groups = -(-vectors.count() // SHARE) or 1, -(-queries.count() // GROUP) or 1
    place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = vectors.select("id", "vector", place(shares).alias("share"), every(groups).alias("group"), F.lit(False).alias("asks"))
    right = queries.select("id", "vector", every(shares).alias("share"), place(groups).alias("group"), F.lit(True).alias("asks"))
    met = left.unionByName(right).select((F.col("share") * groups + F.col("group")).cast("bigint").alias("cell"), "id", "vector", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, edges in whole_cells(batches):
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                own = batch.slice(a, b - a)
                ids, matrix, asks = own["id"].to_numpy(), _matrix(own["vector"]), own["asks"].to_numpy(zero_copy_only=False)
                if asks.all() or not asks.any():
                    continue
                found, scores = best_in_cell(ids[~asks], matrix[~asks], ids[asks], matrix[asks], k)
                real = found >= 0 if (ids >= 0).all() else scores > np.iinfo(np.int64).min // 4
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[asks], k)[real.ravel()]), pa.array(found[real]), pa.array(scores[real])], names=["query_id", "id", "score"])

    ship_code(vectors.sparkSession)
    found = met.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
