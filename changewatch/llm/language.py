"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts on the executors and sums one
small matrix per task. Scoring broadcasts the matrix of log-probabilities and
adds up, for a batch of texts at a time, the entries of all their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.characters import letters
from changewatch.llm.texts import Slice, map_texts, ship_code, slices

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages in order, their log-shares of the texts, and the log-probability of each bucket by language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def ngrams(part: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: buckets of the slice's n-grams, and the text that each is in.

    Any run of characters other than letters counts as one gap. An n-gram may
    have gaps but never reaches into the next text.
    """
    codes, bounds = letters(part)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    codes, text = codes[keep], text[keep]
    own = codes * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    chain = np.zeros(len(own), np.uint32)
    for size in range(1, max(SIZES) + 1):
        chain = chain[: len(own) - size + 1] * np.uint32(0x85EBCA6B) + own[size - 1 :] if len(own) >= size else own[:0]
        if size in SIZES:
            within = text[: len(chain)] == text[size - 1 :] if len(chain) else np.zeros(0, bool)
            yield ((chain ^ (chain >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(16))[within], text[: len(chain)][within]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 5000) -> LanguageModel:
    """Learn from the labelled texts.

    About ``per_language`` texts of each language, chosen by a hash of the key,
    are counted; the languages' shares come from all rows. Rows without text or
    language teach nothing. A table without any gives a model that knows no
    language.
    """
    rows = labelled.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where("text is not null and lang is not null")
    totals = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS), np.float32))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / totals[name])])
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            own = np.searchsorted(languages, batch.column(0).to_pylist())
            for part in slices(batch.column(1)):
                for buckets, texts in ngrams(part):
                    sums += np.bincount(own[part.first + texts] * BUCKETS + buckets, minlength=sums.size).reshape(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in sums], pa.binary()), pa.array(range(len(languages)), pa.int32())], names=["counts", "language"])

    ship_code(labelled.sparkSession)
    counts = np.zeros((len(languages), BUCKETS))
    for row in chosen.repartition(8).mapInArrow(count, "counts binary, language int").toLocalIterator():
        counts[row["language"]] += np.frombuffer(row["counts"], np.int64)
    weights = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)).astype(np.float32)
    shares = np.array([totals[name] for name in languages], float)
    return LanguageModel(languages, np.log(shares / shares.sum()), weights)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """The language of every whole text.

    Returns the columns ``keep``, ``lang_pred`` and ``score``, the language's
    share of the probability. A null text, one without a letter, and any text
    where the model knows no language give ``und`` and 0. Of equally likely
    languages the first by name wins. Repeated rows are each reported.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        languages, prior, weights = shared.value
        names, scores = [], []
        for part in slices(column):
            count = part.last - part.first
            sums = np.tile(prior, (count, 1))
            lettered = np.zeros(count, bool)
            codes, bounds = letters(part)
            lettered[np.searchsorted(bounds, np.flatnonzero(codes), "right") - 1] = True
            for buckets, texts in ngrams(part):
                for k in range(len(languages)):
                    sums[:, k] += np.bincount(texts, weights[k][buckets], count)
            if not languages:
                names += [UNKNOWN] * count
                scores += [0.0] * count
                continue
            best = sums.argmax(axis=1)
            shares = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            names += [languages[b] if some else UNKNOWN for b, some in zip(best, lettered)]
            scores += np.where(lettered, shares, 0.0).tolist()
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(documents, text, [*keep], score, "lang_pred string, score double")
