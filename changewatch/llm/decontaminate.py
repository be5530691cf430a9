"""Benchmark decontamination: find passages of test items in training documents.

Every item's windows of consecutive words become hashes in a broadcast sorted
set. One pass over the documents looks up each run of words; a hit counts once
its words are equal to the item's. Documents and items are never shuffled. Items
that are too large for one broadcast are searched for in several passes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.llm.texts import LOWER, Slice, Words, characters_before, map_texts, runs, slices, words

#: Most text bytes of the items searched for in one pass, but for a single longer one; each executor's Python workers hold about four times as much.
ITEM_BYTES = 64 << 20


class Windows:
    """The different windows of all items, sorted by hash, for each length; and whose each one is.

    A window that many items share is kept and compared once.
    """

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.ids = [one for one, _ in items]
        texts = [text.encode() for _, text in items]
        self.data = LOWER[np.frombuffer(b"".join(texts), np.uint8)]
        self.words = words(self.data, np.cumsum([0, *map(len, texts)]))
        counts = np.bincount(self.words.text, minlength=len(items))
        begins = np.cumsum(counts) - counts
        self.tables = {}
        for length in np.unique(np.minimum(counts, size)).tolist():
            if not length:
                continue
            own = runs(self.words.hash, length)
            if length == size:
                at = np.flatnonzero(self.words.text[: len(own)] == self.words.text[length - 1 :])
            else:
                at = begins[counts == length]
            at = at[np.argsort(own[at], kind="stable")]
            new = np.ones(len(at) + 1, bool)
            leader = 0
            for k in (np.flatnonzero(own[at[1:]] == own[at[:-1]]) + 1).tolist():
                leader = leader if not new[k - 1] else k - 1
                new[k] = self._window(at[k], length) != self._window(at[leader], length)
            starts = np.flatnonzero(new)
            first = at[starts[:-1]]
            marks = np.zeros(1 << 20, bool)
            marks[own[first] >> np.uint64(44)] = True
            self.tables[length] = (own[first], first, marks, self.words.text[at], starts)

    def _window(self, first: int, length: int) -> list[bytes]:
        return _spelled(self.data[self.words.start[first] : self.words.end[first + length - 1]], self.words, first, length)

    def scan(self, part: Slice) -> tuple[Words, np.ndarray, list[set[int]]]:
        """The words of a slice, which of them are hit, and the items found in each text."""
        seen = words(part.data, part.bounds)
        cover = np.zeros(len(seen.hash) + 1, np.int64)
        found: list[set[int]] = [set() for _ in range(part.last - part.first)]
        for length, (hashes, at, marks, owners, starts) in self.tables.items():
            own = runs(seen.hash, length)
            near = np.flatnonzero(marks[own >> np.uint64(44)])
            near = near[seen.text[near] == seen.text[near + length - 1]]
            low, high = np.searchsorted(hashes, own[near]), np.searchsorted(hashes, own[near], "right")
            hit: set[tuple[int, int]] = set()
            for k, a, b in zip(*(x[high > low].tolist() for x in (near, low, high))):
                spelled = _spelled(LOWER[part.data[seen.start[k] : seen.end[k + length - 1]]], seen, k, length)
                for i in range(a, b):
                    if spelled == self._window(at[i], length):
                        cover[k] += 1
                        cover[k + length] -= 1
                        hit.add((int(seen.text[k]), i))
            for text, i in hit:
                found[text].update(owners[starts[i] : starts[i + 1]].tolist())
        return seen, np.cumsum(cover[:-1]) > 0, found


def _spelled(data: np.ndarray, seen: Words, first: int, length: int) -> list[bytes]:
    """``length`` words from number ``first`` on; ``data`` has their lower-cased bytes."""
    text, base = data.tobytes(), seen.start[first]
    return [text[a - base : b - base] for a, b in zip(seen.start[first : first + length], seen.end[first : first + length])]


def hit_spans(part: Slice, seen: Words, hit: np.ndarray) -> list[list[dict[str, int]]]:
    """For each text, the runs of hit words: their characters, and the first and last word's number in the text."""
    spans: list[list[dict[str, int]]] = [[] for _ in range(part.last - part.first)]
    if not hit.any():
        return spans
    first = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (np.diff(seen.text) > 0)]))
    last = np.flatnonzero(hit & np.concatenate([~hit[1:] | (np.diff(seen.text) > 0), [True]]))
    text, place = seen.text[first], characters_before(part)
    base, word = place[part.bounds[text]], np.searchsorted(seen.text, text)
    for k, *span in np.column_stack([text, place[seen.start[first]] - base, place[seen.end[last]] - base, first - word, last - word]).tolist():
        spans[k].append(dict(zip(("start", "end", "first", "last"), span)))
    return spans


def joined_runs(found: Column) -> Column:
    """Runs of hit words of several searches as those of one: runs that overlap or follow one another are one."""
    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"), last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        apart = (F.size(done) == 0) | (run["first"] > F.get(done, F.size(done) - 1)["last"] + 1)
        return F.when(apart, F.array_append(done, run)).otherwise(F.array_append(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), longer))

    ordered = F.array_sort(found, lambda x, y: F.when(x["first"] != y["first"], x["first"] - y["first"]).otherwise(x["last"] - y["last"]))
    return F.aggregate(ordered, F.array().cast(_RUNS), add)


_RUNS = "array<struct<start:int,end:int,first:int,last:int>>"


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Find benchmark passages in documents.

    Returns the columns ``keep`` (the key, unless given), with ``n_words``,
    ``n_hit`` (words inside any occurrence of an item's window), ``spans``
    (character spans of these words) and ``items`` (ids, as strings, of items
    with an occurring window, in order). Windows have ``window`` words; a
    shorter item is one window.

    The items are broadcast. If they hold more than ``ITEM_BYTES`` of text, they
    are dealt to parts, and the documents are read once for each. Null and
    empty texts have no words; an item without words matches nothing; items
    with a null id mark words but aren't listed; rows with an equal id are one
    item. Repeated documents are each reported. Without items nothing is hit.
    """
    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("id"), F.col(f"`{item_text}`").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 if size <= ITEM_BYTES else -(-2 * size // ITEM_BYTES)
    keep = keep or [key]
    names = [f"k{n}" for n in range(len(keep))]
    body = names[keep.index(text)] if text in keep else "body"
    found = documents.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)], *([] if text in keep else [F.col(f"`{text}`").alias(body)]))

    def scan(windows: Broadcast[Windows]) -> Callable[[pa.Array], list[pa.Array]]:
        def run(column: pa.Array) -> list[pa.Array]:
            counts, spans, listed = [], [], []
            for part in slices(column):
                seen, hit, own = windows.value.scan(part)
                counts += np.bincount(seen.text, minlength=len(own)).tolist()
                spans += hit_spans(part, seen, hit)
                listed += [sorted({windows.value.ids[i] for i in x} - {None}) for x in own]
            span = pa.struct([(name, pa.int32()) for name in ("start", "end", "first", "last")])
            return [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(listed, pa.list_(pa.string()))]

        return run

    for n in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == n)
        windows = documents.sparkSession.sparkContext.broadcast(Windows([tuple(row) for row in own.collect()], window))
        carried = [c for c in found.columns if c != "n_words" and (c != "body" or n < parts - 1)]
        found = map_texts(found, body, carried, scan(windows), f"n_words bigint, runs{n} {_RUNS}, items{n} array<string>")
    every = lambda name: F.concat(*[F.col(f"{name}{n}") for n in range(parts)])
    runs_, listed = (every("runs"), every("items")) if parts == 1 else (joined_runs(every("runs")), F.array_sort(F.array_distinct(every("items"))))
    found = found.select(*names, "n_words", runs_.alias("runs"), listed.alias("items"))
    hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda total, run: total + run["last"] - run["first"] + 1)
    spans = F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end")))
    return found.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_words", hit.alias("n_hit"), spans.alias("spans"), "items")


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the given character spans, which are in order and apart."""
    before = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    after = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    pieces = F.zip_with(before, after, lambda a, b: F.substring(text, a + 1, b - a))
    return F.array_join(pieces, "")
