"""Page extraction against a step-by-step implementation of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from changewatch import functions as CF
from changewatch.functions.codes import WHITESPACE

# Pieces of made-up pages: anchors in several cases, labels, dates, digits,
# white space of several kinds and entities.
TOKENS = ["Product", "product", "PRODUCT", "Monograph", "MONOGRAPH", "monograph", "Veterinary",
          "veterinary", "Date", "date", "DATE", "update", " ", "  ", "\t", "\n", " ", "　",
          "&nbsp;", ":", "<h2>", "</h2>", "2024-03-01", "2019-12-31", "2024-02-30", "1", "12",
          "2024-3-01", "x", "é", "Electronic", "is", "not", "available", "20240301"]

VALUE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _find_ci(text, word, start):
    return text.lower().find(word.lower(), start)


def _product_anchor_end(text):
    low = text.lower()
    i = low.find("product")
    while i >= 0:
        j = i + len("product")
        k = j
        while k < len(text) and text[k] in WHITESPACE:
            k += 1
        if k > j and low.startswith("monograph", k):
            return k + len("monograph")
        i = low.find("product", i + 1)
    return None


def _value_after(text, start):
    """Each later 'Date' in turn: skip non-digits, then expect dddd-dd-dd."""
    i = _find_ci(text, "date", start)
    while i >= 0:
        k = i + 4
        while k < len(text) and not ("0" <= text[k] <= "9"):
            k += 1
        if VALUE.match(text, k) and all("0" <= c <= "9" for c in text[k:k + 4]):
            return text[k:k + 10]
        i = _find_ci(text, "date", i + 1)
    return None


def stepwise_extract(text):
    end = _product_anchor_end(text)
    if end is not None:
        v = _value_after(text, end)
        if v:
            return v, "product"
    vet = _find_ci(text, "veterinary", 0)
    if vet >= 0:
        mono = _find_ci(text, "monograph", vet + len("veterinary"))
        if mono >= 0:
            v = _value_after(text, mono + len("monograph"))
            if v:
                return v, "veterinary"
    mono = _find_ci(text, "monograph", 0)
    if mono >= 0:
        v = _value_after(text, mono + len("monograph"))
        if v:
            return v, "generic"
    return None, None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), min_size=0, max_size=30), min_size=40, max_size=40))
def test_rules_match_step_by_step_reading(spark, pages):
    texts = ["".join(p) for p in pages]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, html string")
    rows = df.select("i", CF.extract_pm_date("html").alias("d"),
                     CF.extract_pm_date_rule("html").alias("r")).orderBy("i").collect()
    for row, text in zip(rows, texts):
        assert (row.d, row.r) == stepwise_extract(text), text
