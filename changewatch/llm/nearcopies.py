"""N-gram Jaccard join: near copies by a MinHash LSH forest and exact verification.

Texts are sets of word runs. Each set has a signature of least hashes, dealt to
several trees. Sorted signatures are the tries of the forest: sets with a common
prefix lie side by side. From full depth, the prefix that sets must share is made
shorter one step at a time. Sets that meet are linked if enough of their whole
signatures agree, and sets linked at a greater depth aren't compared again. The
last step is the one at which a pair at the threshold meets in some tree with the
target probability. Inside each group of linked sets all pairs are then compared
exactly.

Equal sets are one class throughout, so exact copies cost nothing. No pair
leaves a task: tasks return one row for each member, with its number of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.groups import cells, components, linked_parts, whole_cells
from changewatch.llm.texts import Slice, map_texts, mix, runs, slices, words
from changewatch.session import shared_dir

TREES = 16
DEPTH = 8
#: Members of a cell in which candidates are looked up, and of one in which texts are compared.
CANDIDATES, COMPARED = 4096, 2048
_VOCABULARY = 2048


def prefix_length(threshold: float, recall: float) -> int:
    """How far prefixes are shortened: to the longest under which a pair at the threshold meets in a tree with probability ``recall``."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**length) ** TREES >= recall:
            return length
    return 1


def shingles(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text, as hashes sorted by text, and where each text's start.

    A text with fewer words has one run of all of them; one without words has none.
    """
    seen = words(part.data, part.bounds)
    count = part.last - part.first
    number = np.bincount(seen.text, minlength=count)
    own = runs(seen.hash, size)
    within = seen.text[: len(own)] == seen.text[size - 1 :] if len(own) else np.zeros(0, bool)
    hashes, text = [own[within]], [seen.text[: len(own)][within]]
    first = np.cumsum(number) - number
    for length in range(1, size):
        short = np.flatnonzero(number == length)
        if len(short):
            hashes.append(runs(seen.hash, length)[first[short]])
            text.append(short)
    hashes, text = np.concatenate(hashes), np.concatenate(text)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(count + 1))


def set_names(hashes: np.ndarray, starts: np.ndarray) -> list[bytes | None]:
    """A 16-byte name for each set; equal sets have equal names, an empty one has none."""
    full = np.flatnonzero(np.diff(starts))
    names: list[bytes | None] = [None] * (len(starts) - 1)
    if len(full):
        sums = np.column_stack([np.add.reduceat(mix(hashes * np.uint64(odd)), starts[full]) for odd in (0xA24BAED4963EE407, 0x9FB21C651E98DF25)])
        for k, name in zip(full.tolist(), sums):
            names[k] = name.tobytes()
    return names


def signatures(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` least hashes of each set, each under an order of its own."""
    full = np.flatnonzero(np.diff(starts))
    out = np.zeros((len(starts) - 1, size), np.uint32)
    if len(full):
        factors = np.random.default_rng(11).integers(1, 1 << 63, (size, 2), np.uint64) | np.uint64(1)
        for k, (a, b) in enumerate(factors):
            out[full, k] = np.minimum.reduceat(((hashes ^ b) * a >> np.uint64(32)).astype(np.uint32), starts[full])
    return out


def _sketched(size: int, length: int):
    def sketch(column: pa.Array) -> list[pa.Array]:
        names, prefixes, ways, bytes_ = [], [], [], []
        for part in slices(column):
            hashes, starts = shingles(part, size)
            names += set_names(hashes, starts)
            whole = signatures(hashes, starts, TREES * DEPTH)
            signed, deeper = whole[:, : TREES * length], whole[:, TREES * length :].reshape(len(whole), -1, TREES)
            value = np.tile(np.arange(1, TREES + 1, dtype=np.uint64), (len(signed), 1))
            for k in range(length):
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + signed[:, k::length])
            prefixes += list(value.view(np.int64))
            way = np.zeros((len(whole), TREES), np.int64)
            for k in range(DEPTH - length):  # a byte of each value tells branches apart well enough
                way = way << 8 | (deeper[:, k] & 255)
            ways += list(way)
            bytes_ += [row.tobytes() for row in signed.astype(np.uint8)]
        return [pa.array(names, pa.binary()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(ways, pa.list_(pa.int64())), pa.array(bytes_, pa.binary())]

    return sketch


def climb(sketch: np.ndarray, way: np.ndarray, least: float, steps: int) -> np.ndarray:
    """Link sets that meet in one branch of a tree; returns the first set that each one is linked to over any steps.

    ``way`` sorts the sets by the ``steps`` values below the branch. Prefixes are
    shortened value by value up to the whole branch. Any two sets meet once, and
    are linked if at least ``least`` bytes of their sketches agree, unless they are
    linked already.
    """
    root = np.arange(len(way))
    met = np.arange(len(way) + 1)
    for step in range(steps + 1):
        prefix = way >> (8 * step) if step < steps else np.zeros(len(way), np.int64)
        edges = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1], [True]]))
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            own = root[a:b]
            if (own == own[0]).all():
                continue
            near = own[:, None] == own
            inner = met[np.searchsorted(met, a) : np.searchsorted(met, b)] - a
            for first, last in zip(inner.tolist(), inner[1:].tolist()):
                for i in range(first, last, 64):
                    rows = slice(i, min(i + 64, last))
                    others = last + np.flatnonzero((own[last:] != own[first]) | (own[first:last] != own[first]).any())
                    agree = (sketch[a:b][rows, None] == sketch[a:b][others]).sum(axis=2, dtype=np.uint16) >= least
                    near[rows, others] |= agree
                    near[others, rows] |= agree.T
            root[a:b] = a + linked_parts(near)
        met = edges
        if (root == root[0]).all():
            break
    return root


def _candidates(agreeing: float, steps: int):
    """Of each cell, a link from every set to the first of those that it may be near to."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, edges in whole_cells(batches):
            if not batch.num_rows:
                continue
            way = batch["way"].to_numpy()
            order = np.lexsort((way, np.repeat(np.arange(len(edges) - 1), np.diff(edges))))
            sketch, way = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)[order], way[order]
            root = np.arange(batch.num_rows)
            least = agreeing * sketch.shape[1]
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                if b - a == 2:
                    root[b - 1] -= (sketch[a] == sketch[a + 1]).sum() >= least
                elif b - a > 2:
                    root[a:b] = a + climb(sketch[a:b], way[a:b], least, steps)
            linked = np.flatnonzero(root != np.arange(len(root)))
            names = batch["name"]
            yield pa.RecordBatch.from_arrays([names.take(pa.array(order[linked])), names.take(pa.array(order[root[linked]]))], names=["u", "v"])

    return link


def overlaps(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many hashes any two of the sets share."""
    count = len(starts) - 1
    shared = np.zeros((count, count), np.float32)
    owner = np.repeat(np.arange(count), np.diff(starts))
    order = np.argsort(hashes, kind="stable")
    own, owner = hashes[order], owner[order]
    new = np.ones(len(own), bool)
    new[1:] = own[1:] != own[:-1]
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1].reshape(-1), owner[common]
    edges = np.searchsorted(column, np.arange(0, column[-1] + 1 + _VOCABULARY, _VOCABULARY)) if len(column) else []
    for a, b in zip(edges, edges[1:]):
        present = np.zeros((count, int(column[b - 1] - column[a]) + 1), np.float32)
        present[owner[a:b], column[a:b] - column[a]] = 1
        shared += present @ present.T
    return shared


def _compared(size: int, threshold: float):
    """Of each cell, every member's links, weighed by copies, and the first member that it is linked to over any steps."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, edges in whole_cells(batches):
            if not batch.num_rows:
                continue
            hashes, sizes = [], []
            for part in slices(batch["text"]):
                found, starts = shingles(part, size)
                hashes.append(found)
                sizes.append(np.diff(starts))
            hashes, sizes = np.concatenate(hashes), np.concatenate(sizes)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            copies, block, across = (batch[c].to_numpy(zero_copy_only=False) for c in ("copies", "block", "across"))
            links, root = np.zeros(batch.num_rows, np.int64), np.arange(batch.num_rows)
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                both = overlaps(hashes[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                near = both >= threshold * (sizes[a:b, None] + sizes[a:b] - both) - 1e-6
                np.fill_diagonal(near, False)
                if across[a]:
                    near &= block[a:b, None] != block[a:b]
                links[a:b] = near @ copies[a:b]
                root[a:b] = a + linked_parts(near)
            names = batch["name"]
            yield pa.RecordBatch.from_arrays([names, pa.array(links), names.take(pa.array(root))], names=["name", "links", "root"])

    return compare


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group documents whose sets of ``size``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns one row for each document: the key, ``group`` (the least key of all
    documents that it is linked to over any number of links, or its own) and
    ``links``, the number of other documents at or above the threshold, copies
    included. Words are compared without regard to case of A to Z, or to signs
    between them. Null texts and texts without words are linked to nothing, and
    so are rows with a null key. Rows that are equal count as copies, and texts
    that share a key are compared like any others.
    """
    shared_dir(documents.sparkSession)
    length = prefix_length(threshold, recall)
    keyed = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    # A key may have several texts, so a text is found again by both.
    keyed = keyed.withColumn("mark", F.xxhash64("text"))
    sketches = map_texts(keyed, "text", ["key", "mark"], _sketched(size, length), "name binary, prefixes array<bigint>, ways array<bigint>, sketch binary").checkpoint()
    named = sketches.where("name is not null and key is not null")
    sets = named.groupBy("name").agg(F.count("*").alias("copies"), F.min(F.struct("key", "mark")).alias("first"))

    branches = F.explode(F.arrays_zip(F.col("prefixes").alias("prefix"), F.col("ways").alias("way")))
    members = named.select("name", branches.alias("b"), "sketch").select("name", "b.*", "sketch").dropDuplicates(["prefix", "name"])
    found = cells(members, "prefix", "name", CANDIDATES).select("cell", "name", "way", "sketch").mapInArrow(_candidates(threshold - 0.25, DEPTH - length), "u binary, v binary")
    groups = components(found)

    chosen = sets.join(groups, sets["name"] == groups["node"]).select("first.*", "name", "copies", F.col("root").alias("candidates"))
    texts = keyed.join(chosen, ["key", "mark"]).dropDuplicates(["name"])
    compared = cells(texts, "candidates", "name", COMPARED).select("cell", "name", "text", "copies", "block", "across").mapInArrow(_compared(size, threshold), "name binary, links bigint, root binary").checkpoint()
    linked = components(compared.select(F.col("name").alias("u"), F.col("root").alias("v")))
    links = compared.groupBy("name").agg(F.sum("links").alias("links"))

    classes = sets.join(links, "name", "left").join(linked.withColumnRenamed("node", "name"), "name", "left")
    classes = classes.select("name", F.col("first.key").alias("first"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("root", "name").alias("root")).checkpoint()
    leaders = classes.groupBy("root").agg(F.min("first").alias("group"))
    classes = classes.join(leaders, "root").select("name", "group", "links")
    rows = sketches.select("key", F.when(F.col("key").isNotNull(), F.col("name")).alias("name")).join(classes, "name", "left")
    return rows.select(F.col("key").alias(key), F.coalesce("group", "key").alias("group"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))
