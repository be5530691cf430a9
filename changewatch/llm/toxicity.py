"""Toxicity: a learned lexicon, matched with misspellings, and weighed by context.

Terms are words, or beginnings of words, that stand in many different contexts
of toxic documents and hardly elsewhere. A trie of the terms, intersected with
the automaton of all strings within one edit or swap of letters, becomes one transition array that
reads every letter of a text once. Hits weigh by how they occur: as written or
misspelled, and in a quotation or not. A document is as toxic as its worst
stretch of words; labelled documents set all weights.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.automaton import determinise, minimise, stretches, trace
from changewatch.llm.characters import CODE_POINTS, letters
from changewatch.llm.labelled import labelled_sample
from changewatch.llm.texts import Slice, map_texts, slices

STEM = "*"
#: Opening and closing quotation marks.
QUOTES = ('""', "''", "“”", "„“", "„”", "‘’", "‚‘", "«»", "»«", "‹›", "›‹", "「」", "『』")
#: Most characters of a quotation.
QUOTATION = 300
#: Words of a stretch whose hits are weighed together.
WINDOW = 100
#: Shortest word that may have a spelling mistake.
LONG = 5
#: In place of the number of edits: the last of two swapped letters was read, and the one before it must follow.
SWAPPED = 2
#: Shares of a term's plain hits that misspelled and quoted ones are taken to have where labels show too few.
MISSPELLED, QUOTED = 0.02, 0.05


def _quotation(marks: str) -> str:
    """A pattern for text between two marks: none of them stands inside a word, as an apostrophe does."""
    first, last = marks
    inside = rf"(?:[^{first}{last}\n]|(?<=[^\W_]){last}(?=[^\W_])){{1,{QUOTATION}}}?"
    if first in "「『":  # between words without spaces
        return first + inside + last
    tight = first == last or first in "»›"  # the same marks also close or open other quotations
    return rf"(?<![^\W_]){first}" + (r"(?=\S)" if tight else "") + inside + (r"(?<=\S)" if tight else "") + rf"{last}(?![^\W_])"


_QUOTATIONS = re.compile("|".join(map(_quotation, QUOTES)))


def quoted(text: str, places: np.ndarray) -> np.ndarray:
    """Which characters of a text, given in order, stand in a quotation."""
    spans = np.array([m.span() for m in _QUOTATIONS.finditer(text)], np.int64).reshape(-1, 2)
    at = np.searchsorted(spans[:, 0], places, "right") - 1
    return (at >= 0) & (places < np.append(spans[:, 1], 0)[at])


class Lexicon:
    """Terms as one automaton over letters. A term that ends in ``*`` stands for all words that begin so."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        stems = {t[:-1] for t in terms if t.endswith(STEM)}
        whole = {t: i for i, t in enumerate(terms) if not t.endswith(STEM)}
        trie = {t.rstrip(STEM)[:k] for t in terms for k in range(len(t.rstrip(STEM)) + 1)}
        loose = {t[:k] for t in whole if len(t) >= LONG for k in range(len(t) + 1)}
        alphabet = sorted({c for t in trie for c in t})
        self.symbol = np.zeros(CODE_POINTS, np.uint8)
        self.symbol[1:] = 1
        self.symbol[[ord(c) for c in alphabet]] = range(2, len(alphabet) + 2)
        below = {node: [node + c for c in alphabet if node + c in loose] for node in loose}

        def reduced(states: set[tuple[str, int]]) -> frozenset:
            """With skipped letters of terms; a place reached without a mistake makes one with a mistake needless."""
            states |= {(after, 1) for node, edits in states if not edits and node in loose for after in below[node]}
            return frozenset(s for s in states if not s[1] or (s[0], 0) not in states)

        start = reduced({("", 0)})

        def step(states: frozenset, symbol: int) -> frozenset:
            if symbol == 0:
                return start
            letter = alphabet[symbol - 2] if symbol > 1 else None
            after = set()
            for node, edits in states:
                if node.endswith(STEM):
                    after.add((node, 0))
                    continue
                if edits == SWAPPED:
                    after.update({(node, 1)} if letter == node[-2] else ())
                    continue
                own = node + letter if letter else None
                if own in (loose if edits else trie):
                    after.add((own, edits))
                    if not edits and own in stems:
                        after.add((own + STEM, 0))
                if not edits and node in loose:
                    after.add((node, 1))
                    after.update((x, 1) for x in below[node])
                    after.update((x + letter, SWAPPED) for x in below[node] if letter and x + letter in loose)
            return reduced(after)

        place = {t: i for i, t in enumerate(terms)}

        def hit(states: frozenset) -> int:
            """Twice the term's number, and 1 more for a misspelled one; -1 for no term. Whole words go before stems."""
            found = [(edits, node.endswith(STEM), place[node]) for node, edits in states if edits != SWAPPED and node in place and (node in whole or node.endswith(STEM))]
            return 2 * min(found)[2] + min(found)[0] if found else -1

        self.moves, outputs = minimise(*determinise(start, step, len(alphabet) + 2, hit))
        self.hit = np.array(outputs)

    def find(self, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The hits in a slice: text, kind and word number within the text. Last, each text's number of words.

        A term has four kinds of hits, by spelling and quotation.
        """
        codes, bounds = letters(part)
        symbols = self.symbol[codes]
        gaps = np.flatnonzero(symbols == 0) + 1
        hit = self.hit[trace(self.moves, symbols, stretches(gaps, bounds, 256))]
        last = np.ones(len(symbols), bool)
        last[:-1] = symbols[1:] == 0
        last[bounds[1:][bounds[1:] > 0] - 1] = True
        last &= symbols > 0
        number = np.concatenate([[0], np.cumsum(last)])
        at = np.flatnonzero((hit >= 0) & last)
        text = np.searchsorted(bounds, at, "right") - 1
        inside = np.zeros(len(at), np.int64)
        for k in np.unique(text).tolist():
            own = part.data[part.bounds[k] : part.bounds[k + 1]].tobytes().decode("utf-8", "replace")
            inside[text == k] = quoted(own, at[text == k] - bounds[k])
        return text, 2 * hit[at] + inside, number[at] - number[bounds[text]], np.diff(number[bounds])


class ToxicityModel(NamedTuple):
    """The lexicon, what each kind of hit adds, what each word of a stretch takes off, and how a stretch's sum becomes log-odds."""

    lexicon: Lexicon
    weights: np.ndarray
    usual: float
    line: tuple[float, float]

    def stretches(self, text: np.ndarray, kind: np.ndarray, word: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The greatest sum of any stretch of each text, for hits in order of text and word."""
        size = np.minimum(words, WINDOW)
        place = word + np.concatenate([[0], np.cumsum(words + WINDOW)])[text]
        sums = np.concatenate([[0.0], np.cumsum(self.weights[kind])])
        best = np.zeros(len(words))
        np.maximum.at(best, text, sums[np.searchsorted(place, place + WINDOW)] - sums[:-1])
        return np.clip(best - size * self.usual, -10, 10)


def learn_terms(sample: DataFrame) -> list[str]:
    """Terms of a sample with ``text`` and ``label``.

    A word counts once for each word that stands before it, so that copies of
    one document count as one. Words and their beginnings are terms if their
    share in toxic documents can't be chance, given how many were looked at.
    """
    spelled = F.split(F.lower("text"), r"[^\p{L}]+")
    pairs = F.zip_with(spelled, F.concat(F.array(F.lit("")), spelled), lambda word, before: F.struct(word.alias("word"), F.xxhash64(before).alias("before")))
    seen = sample.select("label", F.explode(pairs).alias("p")).select("label", "p.*").where("length(word) > 2").distinct()
    counts = seen.groupBy("word").agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") <= 0).alias("clean"))
    beginnings = F.concat(F.array(F.concat("word", F.lit("$"))), F.transform(F.sequence(F.lit(3), F.least(F.lit(12), F.length("word"))), lambda k: F.substring("word", F.lit(1), k)))
    parts = counts.select(F.explode(beginnings).alias("part"), "toxic", "clean").groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    whole = parts.where("part like '%$'").agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not whole[0] or not whole[1]:
        parts.unpersist()
        return []
    share = whole[0] / (whole[0] + whole[1])
    number = parts.count()
    of = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(of / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - of) / (1 - share))).otherwise(0)
    found = parts.where((of > max(0.5, share)) & (surprise > float(np.log(number) + 3))).select("part").orderBy(F.desc(F.round(surprise, 6)), F.desc(F.length("part")), "part").collect()
    parts.unpersist()
    return _terms([row["part"] for row in found])


def _terms(found: list[str]) -> list[str]:
    """Of the parts, the most telling first, those that neither begin one taken before nor go on from one.

    Whole words that may have a spelling mistake are taken beside their stem,
    since stems are only found as written.
    """
    taken: dict[str, None] = {}
    begun: set[str] = set()
    for part in found:
        word = part.endswith("$") and len(part) > LONG
        if part not in begun and (word or not any(part[:k] in taken for k in range(len(part)))):
            taken[part] = None
            begun.update(part[:k] for k in range(len(part) + 1))
    return [part[:-1] if part.endswith("$") else part + STEM for part in taken]


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", most: int = 20_000) -> ToxicityModel:
    """Learn the lexicon and the weights from about ``most`` labelled documents at most.

    Without documents of both labels the lexicon is empty and the score constant.
    """
    sample = labelled_sample(documents, labels, label, text, key, most).where("text is not null")
    lexicon = Lexicon(learn_terms(sample))
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)
    found = map_texts(sample, "text", ["key", "label"], lambda column: _hits(shared.value, column), "kinds array<int>, places array<int>, words int").orderBy("key", "label").toArrow().combine_chunks()
    toxic = found["label"].to_numpy() > 0
    words = found["words"].to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(toxic)), found["kinds"].combine_chunks().value_lengths().to_numpy())
    kind, place = (found[c].combine_chunks().flatten().to_numpy() for c in ("kinds", "places"))
    total = [words[~toxic].sum() + 1, words[toxic].sum() + 1]
    counts = [np.bincount(kind[toxic[text] == x], minlength=4 * len(lexicon.terms)) for x in (False, True)]
    rare = counts[1].reshape(-1, 4)[:, :1] * np.array([[0, QUOTED, MISSPELLED, QUOTED * MISSPELLED]])
    weights = np.log((counts[1] + rare.ravel() + 0.5) / total[1]) - np.log((counts[0] + 0.5) / total[0])
    model = ToxicityModel(lexicon, weights, float(counts[1].sum() / total[1] - counts[0].sum() / total[0]), (0.0, 0.0))
    return model._replace(line=_logistic(model.stretches(text, kind, place, words), toxic))


def _logistic(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds by Newton's method, drawn a little towards slope 1."""
    rows = np.column_stack([sums, np.ones(len(sums))])
    start = np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))
    line = np.array([1.0, start])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-rows @ line))
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.eye(2)
        step = np.linalg.solve(bend, rows.T @ (toxic - chance) - (line - [1.0, start]))
        line = line + np.clip(step, -1, 1)
    return float(line[0]), float(line[1])


def _hits(lexicon: Lexicon, column: pa.Array) -> list[pa.Array]:
    """Kinds and word numbers of the hits in each text, and its number of words."""
    kinds, places, words = [], [], []
    for part in slices(column):
        text, kind, place, count = lexicon.find(part)
        edges = np.searchsorted(text, np.arange(1, len(count)))
        kinds += np.split(kind, edges)
        places += np.split(place, edges)
        words += count.tolist()
    return [pa.array(kinds, pa.list_(pa.int32())), pa.array(places, pa.list_(pa.int32())), pa.array(words, pa.int32())]


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Score the toxicity of every whole text.

    Returns the columns ``keep``, ``score`` from 0 to 1, and ``terms``: the
    lexicon's terms found. Null and empty texts have no hits and get the score
    of such texts. Repeated rows are each reported.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(column: pa.Array) -> list[pa.Array]:
        own = shared.value
        scores, terms = [], []
        for part in slices(column):
            text, kind, place, words = own.lexicon.find(part)
            slope, offset = own.line
            scores += (1 / (1 + np.exp(-(slope * own.stretches(text, kind, place, words) + offset)))).tolist()
            found: list[list[str]] = [[] for _ in words]
            for k, x in np.unique(np.column_stack([text, kind // 4]), axis=0).tolist():
                found[k].append(own.lexicon.terms[x])
            terms += found
        return [pa.array(scores, pa.float64()), pa.array(terms, pa.list_(pa.string()))]

    return map_texts(documents, text, [*keep], run, "score double, terms array<string>")
