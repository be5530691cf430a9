"""Quality classifier: gradient-boosted trees over statistics of each document.

One pass over the texts makes a short row of numbers for each document. Trees
grow on histograms of a bounded sample of labelled rows; flattened into arrays,
they score a batch of documents at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changewatch.llm.labelled import labelled_sample
from changewatch.llm.texts import Slice, map_texts, slices, words

BINS = 64

#: What is counted byte by byte: small and capital letters, digits, characters outside ASCII, ends of sentences, separators, other signs, spaces, line ends.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "", ".?", ",;:'\"()-", "!#$%&*+/<=>@[\\]^_`{|}~", " \t", "\n\r")
_KIND = np.full(256, 3, np.uint8)
for _k, _chars in enumerate(_KINDS):
    _KIND[[*_chars.encode()]] = _k

STATISTICS = (
    "log_bytes", "log_words", "small", "capital", "digit", "wide", "stop", "separator", "sign", "space", "line",
    "word_length", "word_length_spread", "long_words", "short_words", "distinct_words", "commonest_word", "word_repeats", "pair_repeats", "words_per_stop", "signs_per_word",
)


def statistics(part: Slice) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a slice; an empty text has zeros."""
    count = part.last - part.first
    size = np.diff(part.bounds)
    text = np.repeat(np.arange(count, dtype=np.int32), size)
    kinds = np.bincount(text * len(_KINDS) + _KIND[part.data], minlength=count * len(_KINDS)).reshape(count, -1)
    seen = words(part.data, part.bounds)
    length = (seen.end - seen.start).astype(float)
    n = np.bincount(seen.text, minlength=count)
    some = np.maximum(n, 1)
    mean = lambda values: np.bincount(seen.text, values, count) / some
    average = mean(length)
    order = np.lexsort((seen.hash, seen.text))
    own, sorted_text = seen.hash[order], seen.text[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (sorted_text[1:] != sorted_text[:-1])
    distinct = np.bincount(sorted_text[new], minlength=count)
    first = np.flatnonzero(new)
    commonest = np.zeros(count)
    np.maximum.at(commonest, sorted_text[first], np.diff(np.append(first, len(own))))
    again = lambda gap: np.bincount(seen.text[gap:][(seen.hash[gap:] == seen.hash[:-gap]) & (seen.text[gap:] == seen.text[:-gap])], minlength=count) / some
    columns = [
        np.log1p(size), np.log1p(n), *(kinds / np.maximum(size, 1)[:, None]).T,
        average, np.sqrt(np.maximum(mean(length**2) - average**2, 0)), mean(length > 12), mean(length < 3), distinct / some, commonest / some, again(1), again(2),
        n / (kinds[:, 4] + 1), kinds[:, 6] / some,
    ]
    return np.column_stack(columns).astype(np.float32)


class Trees(NamedTuple):
    """Complete trees of one depth, as arrays: by tree and inner node the statistic and its limit, by tree and leaf the value."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 5.0) -> Trees:
    """Boost ``trees`` trees on histograms of the rows, each fitted to the gradient of the log-loss.

    Every node splits where it gains most; a node without a useful split sends
    all its rows to the left. Without rows, or with one label only, the score
    is constant.
    """
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    if not len(rows) or len(np.unique(labels)) < 2:
        return Trees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32).T
    bins = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)])
    width = bins.shape[1]
    slots = bins + np.arange(width) * BINS
    total = np.full(len(rows), start)
    features, limits, values = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            count = 2**level
            local = node - (count - 1)
            place = (local[:, None] * (width * BINS) + slots).ravel()
            sums = [np.bincount(place, np.repeat(x, width), count * width * BINS).reshape(count, width, BINS) for x in (slope, bend)]
            left = [x.cumsum(axis=2)[:, :, :-1] for x in sums]
            whole = [x.sum(axis=2, keepdims=True) for x in sums]
            gain = left[0] ** 2 / (left[1] + penalty) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + penalty) - whole[0] ** 2 / (whole[1] + penalty)
            best = gain.reshape(count, -1).argmax(axis=1)
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            own = np.arange(count) + count - 1
            feature[own] = np.where(useful, best // (BINS - 1), 0)
            cut = np.where(useful, best % (BINS - 1), BINS)
            limit[own] = np.where(useful, edges[feature[own], np.minimum(cut, BINS - 2)], np.inf)
            node = 2 * node + 1 + (bins[np.arange(len(rows)), feature[node]] > cut[local])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        total += value[leaf]
        features.append(feature)
        limits.append(limit)
        values.append(value)
    return Trees(start, np.array(features), np.array(limits), np.array(values))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", most: int = 20_000) -> Trees:
    """Learn from about ``most`` labelled documents at most, chosen by a hash of the key.

    Rows with a null label teach nothing; a null text counts as empty.
    """
    sample = labelled_sample(documents, labels, label, text, key, most)
    found = map_texts(sample, "text", ["key", "label"], _statistics_column, "statistics binary").orderBy("key", "label").toArrow()
    if not found.num_rows:
        return grow(np.zeros((0, len(STATISTICS)), np.float32), np.zeros(0))
    table = np.frombuffer(b"".join(found["statistics"].to_pylist()), np.float32).reshape(found.num_rows, -1)
    return grow(table, found["label"].to_numpy().astype(float))


def _statistics_column(column: pa.Array) -> list[pa.Array]:
    return [pa.array([row.tobytes() for part in slices(column) for row in statistics(part)], pa.binary())]


def score(documents: DataFrame, model: Trees, text: str = "text", keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Score the quality of every whole text.

    Returns the columns ``keep`` and ``score``, from 0 to 1; higher is better.
    Null and empty texts get the score of a document whose statistics are all
    zero. Repeated rows are each reported.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(column: pa.Array) -> list[pa.Array]:
        scores = [shared.value.score(statistics(part)) for part in slices(column)]
        return [pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())]

    return map_texts(documents, text, [*keep], run, "score double")
