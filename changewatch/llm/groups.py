"""Groups of linked rows at scale: connected components, and all pairs of a group in bounded cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The connected components of links with columns ``u`` and ``v``, as rows ``node`` and ``root``.

    Each round ties every node's neighbours to the least of them, first those
    greater than the node and then the others, until all links lead straight to
    the least node of a component, its root. Minima are summed up before the
    shuffle, so a node with very many links is no bottleneck. Nodes without a
    link to another node aren't returned.
    """
    shared_dir(links.sparkSession)
    stars = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())) != state:
        state = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("low", "u").alias("low"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = small.union(least).distinct().checkpoint()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(stars.select("v", "v").distinct())


def cells(members: DataFrame, group: str, node: str, size: int) -> DataFrame:
    """Deal the members of each group with two or more to cells, so that any two meet in a cell.

    A group of up to ``size`` members is one cell. A larger one is cut into
    blocks, and each pair of blocks is a cell, for a task of its own. Adds
    ``cell``, ``block``, and ``across``, true in cells of two blocks; rows come
    sorted by cell.
    """
    counts = members.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / size).cast("int")
    dealt = members.join(counts, group).withColumn("block", F.pmod(F.xxhash64(F.lit("block"), node), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    dealt = dealt.withColumn("cell", cell).withColumn("across", F.col("block") != F.col("other")).drop("n", "other", group)
    return dealt.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Join sorted batches so that no cell is cut; also where each cell starts, and the end."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch["cell"].to_numpy()
        if not len(ids):
            continue
        if held and ids[-1] == held[-1]["cell"][-1].as_py():
            held.append(batch)
            continue
        start = int(np.searchsorted(ids, ids[-1]))
        held.append(batch.slice(0, start))
        yield _joined(held)
        held = [batch.slice(start)]
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
    batch = pa.concat_batches(parts)
    ids = batch["cell"].to_numpy()
    return batch, np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]])) if len(ids) else np.zeros(1, np.int64)


def linked_parts(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the least member that each one is linked to over any number of steps."""
    label = np.arange(len(near), dtype=np.int32)
    near = near | np.eye(len(near), dtype=bool)
    while True:
        least = np.concatenate([np.where(rows, label, len(near)).min(axis=1) for rows in np.array_split(near, max(1, len(near) // 256))]).astype(np.int32)
        least = least[least]
        if (least == label).all():
            return label
        label = least
