"""How filters overlap: what each removes alone, behind others, and on average over all orders.

A set of documents is removed by a group of filters if any of them fails, so the
removals of all groups of filters tell every order's steps. A filter's share is
its Shapley value: the exact solution of the least-squares fit of one number for
each filter to those removals, weighted by group size.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.session import shared_dir

SPACES = "[ \\x09-\\x0D]+"
#: The text filters of :func:`failed_filters`, in order.
FILTERS = ["short", "repetitive", "capitals", "symbols", "repeated"]


def shares(filters: int) -> list[list[int]]:
    """For each filter, the factor of each group's removals in its Shapley value, times the number of orders.

    Groups are numbered by bits. The fit minimises the squared gaps between a
    group's removals and its filters' summed values, each weighted by the Shapley
    kernel; the values of all filters must add up to what they remove together.
    Its normal equations are solved in fractions for all removals at once.
    """
    groups, everyone = 2**filters, 2**filters - 1
    rows = [[Fraction(0)] * (filters + 1 + groups) for _ in range(filters + 1)]
    for group in range(1, everyone):
        size = group.bit_count()
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        inside = [k for k in range(filters) if group >> k & 1]
        for k in inside:
            rows[k][filters + 1 + group] += weight
            for other in inside:
                rows[k][other] += weight
    for k in range(filters):
        rows[k][filters] = rows[filters][k] = Fraction(1)
    rows[filters][filters + 1 + everyone] = Fraction(1)
    for at in range(filters + 1):
        pivot = next(k for k in range(at, filters + 1) if rows[k][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for k in range(filters + 1):
            if k != at and rows[k][at]:
                rows[k] = [x - rows[k][at] * y for x, y in zip(rows[k], rows[at])]
    return [[int(x * factorial(filters)) for x in row[filters + 1 :]] for row in rows[:filters]]


def failed_filters(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``documents`` without the text, with a boolean for each of :data:`FILTERS`, true where the document fails.

    ``short``: under 50 words. ``repetitive``: distinct words are under 65 % of
    all. ``capitals``: over 5 % of the characters are ``A`` to ``Z``.
    ``symbols``: any of ``#$%&*|``. ``repeated``: a document with a smaller key has
    the same text; one without a key is neither smaller nor larger. A null text
    counts as empty. Columns of ``documents`` with the names of filters are replaced.
    """
    shared_dir(documents.sparkSession)
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    words = F.array_remove(F.split(whole, SPACES), "")
    kept = [c for c in documents.columns if c != text and c not in FILTERS]
    found = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("rest"), F.col(f"`{key}`").alias("key"), F.unhex(F.sha2(whole, 256)).alias("digest"),
        F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
        (F.length(whole) * 5 < F.regexp_count(whole, F.lit("[A-Z]")).cast("bigint") * 100).alias("capitals"), whole.rlike("[#$%&*|]").alias("symbols"),
    ).checkpoint()
    first = found.where("key is not null").groupBy("digest").agg(F.min("key").alias("key"))
    marked = found.join(first.withColumn("first", F.lit(True)), ["digest", "key"], "left")
    later = F.col("first").isNull() & F.col("key").isNotNull()
    return marked.select(
        *[F.col(f"rest.`{c}`") for c in kept], (F.col("n_words") < 50).alias("short"), (F.col("n_distinct") * 100 < F.col("n_words") * 65).alias("repetitive"),
        "capitals", "symbols", later.alias("repeated"),
    )


def _steps(filters: int, letters: str) -> Column:
    """A row for each order of the filters and each step in it, with the groups of filters before and after the step."""
    rows = []
    for order in permutations(range(filters)):
        before = 0
        for step, k in enumerate(order, 1):
            rows.append({"filter_order": "".join(letters[f] for f in order), "step": step, "at": k, "before": before, "after": before | 1 << k})
            before |= 1 << k
    return F.explode(F.from_json(F.lit(json.dumps(rows)), "array<struct<filter_order string, step int, at int, before int, after int>>"))


def filter_interactions(documents: DataFrame, part: str, filters: list[str], marks: dict[str, Column], letters: str = "ABCDEFGH") -> DataFrame:
    """For each value of ``part``, each order of the filters and each step: what the step's filter does there.

    ``filters`` names boolean columns, true where a document fails; null counts as
    passed. ``kept`` documents are left after the step, ``removed`` go in it,
    ``redundant`` ones fail its filter but went earlier, ``unique_fails`` fail no
    other filter. For each of ``marks`` there are the removed documents for which
    it is true. ``shapley`` is the filter's removals summed over all orders. A
    null part counts as an empty text, and all orders are there for each part.
    An order is written with a letter for each filter. Eight filters at most.
    """
    count, everyone = len(filters), 2 ** len(filters) - 1
    failed = sum((F.when(F.col(f"`{f}`"), 1 << k).otherwise(0) for k, f in enumerate(filters)), F.lit(0))
    tallies = ["documents", *marks]
    kinds = documents.select(F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), failed.alias("failed"), *[mark.alias(f"m{k}") for k, mark in enumerate(marks.values())])
    kinds = kinds.groupBy("part", "failed").agg(F.count("*").alias("documents"), *[F.count_if(f"m{k}").alias(mark) for k, mark in enumerate(marks)])
    gone = lambda tally: F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(group) != 0, F.col(f"`{tally}`")).otherwise(0)) for group in range(everyone + 1)])
    removals = kinds.groupBy("part").agg(F.sum("documents").alias("all"), *[gone(tally).alias(tally) for tally in tallies])
    values = F.array(*[sum((F.col("documents")[g] * factor for g, factor in enumerate(row) if factor), F.lit(0).cast("bigint")) for row in shares(count)])
    steps = removals.withColumn("values", values).select("*", _steps(count, letters).alias("s")).select("*", "s.*")
    change = lambda tally: F.col(f"`{tally}`")[F.col("after")] - F.col(f"`{tally}`")[F.col("before")]
    own = F.expr("shiftleft(1, at)")
    return steps.select(
        "part", "filter_order", "step", (F.col("all") - F.col("documents")[F.col("after")]).alias("kept"), change("documents").alias("removed"),
        (F.col("documents")[own] - change("documents")).alias("redundant"), (F.col("documents")[everyone] - F.col("documents")[F.lit(everyone) - own]).alias("unique_fails"),
        *[change(mark).alias(mark) for mark in marks], F.col("values")[F.col("at")].alias("shapley"),
    )
