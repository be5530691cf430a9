"""Column functions on hand-made rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changewatch import functions as CF
from changewatch.functions.codes import WHITESPACE
from changewatch.operators.requests import resolve_attempts

D = dt.date

# Page snippets made up for the test, with the date each should give.
PAGES = [
    ("Product Monograph Date: 2024-03-01", "2024-03-01", "OK"),
    ("Monograph Date 2020-01-01 Product Monograph Date 2024-03-01", "2024-03-01", "OK"),
    ("Monograph Date 2020-01-01 Veterinary x Monograph Date 2023-05-06", "2023-05-06", "OK"),
    ("MONOGRAPH last update 2024-03-01", "2024-03-01", "OK"),
    ("Product Monograph Date 2024-03-015", "2024-03-01", "OK"),
    ("Product Monograph Date <h2>2024-03-01</h2>", None, "NOT_FOUND"),
    ("Product Monograph Date <h2>2024-03-01</h2> Date modified: 2026-01-01", "2026-01-01", "OK"),
    ("Date 2024-03-01 Product Monograph", None, "NOT_FOUND"),
    ("Product Monograph Date 2024-02-30", "2024-02-30", "OK"),
    ("Electronic product monograph is not available", None, "NO_E_PM"),
    ("Electronic product monograph is not available. Date modified: 2026-01-01", "2026-01-01", "OK"),
    ("Electronic product\tmonograph\nis not available", None, "NO_E_PM"),
    ("Electronic&nbsp;product monograph is not available", None, "NOT_FOUND"),
    ("Product&nbsp;Monograph Date 2024-03-01", "2024-03-01", "OK"),
    ("Product　Monograph Date 2019-12-31 then Veterinary Monograph Date 2020-01-01",
     "2019-12-31", "OK"),
]


def _one(spark, exprs, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(*exprs).first()


def test_extraction_hand_cases(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAGES)], "i int, html string")
    rows = df.select(
        "i", CF.extract_pm_date("html").alias("d"), CF.detect_no_monograph("html").alias("n"),
    ).orderBy("i").collect()
    for row, (_, date_text, status) in zip(rows, PAGES):
        got = "OK" if row.d else ("NO_E_PM" if row.n else "NOT_FOUND")
        assert (row.d, got) == (date_text, status)


def test_rule_names(spark):
    pages = [("Product Monograph Date 2024-01-01", "product"),
             ("Veterinary Monograph Date 2024-01-01", "veterinary"),
             ("Monograph Date 2024-01-01", "generic"),
             ("nothing here 2024-01-01", None)]
    df = spark.createDataFrame(pages, "html string, rule string")
    got = [r[0] for r in df.select(CF.extract_pm_date_rule("html")).collect()]
    assert got == [p[1] for p in pages]


def test_hostile_page_finishes(spark):
    import time

    page = "Veterinary Product Monograph Date x " * 30_000  # about 1 MB
    _one(spark, [CF.extract_pm_date("v").alias("d")], "Monograph Date 2024-01-01")
    t = time.time()
    row = _one(spark, [CF.extract_pm_date("v").alias("d")], page)
    assert row.d is None
    assert time.time() - t < 8


def test_fallback_date(spark):
    rows = spark.createDataFrame([("x 12024-01-015 y",), ("no date",), ("a 2024-13-45",)], "v string")
    got = [r[0] for r in rows.select(CF.extract_fallback_date("v")).collect()]
    assert got == ["2024-01-01", None, "2024-13-45"]


@pytest.mark.parametrize("text,expected", [
    ("2024-03-01", D(2024, 3, 1)), ("2024-02-30", None), ("2024-3-01", None),
    (" 2024-03-01", None), ("2024-03-01\n", None), ("0000-01-01", None), (None, None),
])
def test_strict_date(spark, text, expected):
    assert _one(spark, [CF.strict_date("v")], text)[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2021-06-09 00:00:00", D(2021, 6, 9)), ("2024-03-02T07:12:44", D(2024, 3, 2)),
    (" 2024-03-02 ", D(2024, 3, 2)), ("2024-03-02 07:12", D(2024, 3, 2)),
    ("2024-03-02T07:12:44.123456", D(2024, 3, 2)), ("N/A", None), ("", None),
    ("2023-02-31", None), ("2023-13-05", None), ("2024-03-02 25:00", None), (None, None),
])
def test_coerce_date(spark, text, expected):
    assert _one(spark, [CF.coerce_date("v")], text)[0] == expected


def test_normalize_code_cases(spark):
    cells = [" 42 ", "42\t", "　42\n", "007", "  ", None, "a b"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r[0] for r in df.select(CF.normalize_code("v")).collect()]
    assert got == ["42", "42", "42", "007", "", None, "a b"]


def test_normalize_code_of_a_number(spark):
    assert _one(spark, [CF.normalize_code("v")], 42, "v int")[0] == "42"


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("0a7 .é")), max_size=12))
def test_normalize_code_laws(spark, text):
    once, twice = _one(spark, [CF.normalize_code("v").alias("a"),
                               CF.normalize_code(CF.normalize_code("v")).alias("b")], text)
    assert once == twice == text.strip(WHITESPACE)
    assert once == "" or not (once[0].isspace() or once[-1].isspace())


def test_build_url_is_literal(spark):
    row = _one(spark, [CF.build_url(F.col("v"), "https://x.example.org/a%20b?code={code}&z=%s")],
               "007")
    assert row[0] == "https://x.example.org/a%20b?code=007&z=%s"


def test_escape_html(spark):
    row = _one(spark, [CF.escape_html("v")], "a&b<c>d\"e'f")
    assert row[0] == "a&amp;b&lt;c&gt;d&quot;e&#39;f"


@pytest.mark.parametrize("new,old,flag", [
    (None, None, 0), (None, D(2024, 1, 1), 0), (D(2024, 1, 1), None, 1),
    (D(2024, 1, 1), D(2024, 1, 1), 0), (D(2024, 1, 1), D(2024, 2, 1), 1),
])
def test_change_flag(spark, new, old, flag):
    df = spark.createDataFrame([(new, old)], "n date, o date")
    assert df.select(CF.change_flag("n", "o")).first()[0] == flag


# Attempt sequences made up for the test: (http_status, error_class, body) per
# attempt, then the status, deciding attempt and date text they should give.
OKPAGE = "<p>Product Monograph</p><p>Date: 2024-03-01</p>"
SEQUENCES = [
    ([(503, None, None), (None, "ReadTimeout", None), (200, None, OKPAGE)], "OK", 3, "2024-03-01"),
    ([(429, None, None), (504, None, None)], "HTTP_504", 2, None),
    ([(None, "SSLError", None)], "REQUEST_ERR: SSLError", 1, None),
    ([(403, None, None)] * 5 + [(200, None, "x 2019-05-05 y 2020-01-01")], "OK_FALLBACK", 6, "2019-05-05"),
    ([(403, None, None)] * 5 + [(200, None, "Electronic product monograph is not available")],
     "FAILED", 6, None),
    ([(500, None, None)] * 5 + [(404, None, None)], "FAILED", 6, None),
    ([(500, None, None)] * 5 + [(None, "ConnectionError", None)], "FAILED", 6, None),
    ([(503, None, None), (503, None, None)], "FAILED", None, None),
    ([(200, None, "<p>No such product</p>")], "NOT_FOUND", 1, None),
    ([(200, None, "Product Monograph Date: 2024-02-30")], "OK", 1, "2024-02-30"),
    ([(404, None, "<html>gone 2024-01-01</html>")], "HTTP_404", 1, None),
]


def test_attempt_sequences(spark):
    rows = []
    fid = 0
    for check_id, (seq, *_rest) in enumerate(SEQUENCES):
        for attempt, (status, err, body) in enumerate(seq, start=1):
            fid += 1
            rows.append((fid, check_id, 1, "c", D(2024, 1, 1), attempt, None, "u", status, err, 1, body))
            if attempt == 1:
                # a copy of the same request, as the log may hold
                rows.append((fid, check_id, 1, "c", D(2024, 1, 1), attempt, None, "u", status, err, 1,
                             body))
    from changewatch.schemas import PAGE_FETCHES

    got = {r.check_id: r for r in resolve_attempts(spark.createDataFrame(rows, PAGE_FETCHES)).collect()}
    for check_id, (_seq, status, attempt, text) in enumerate(SEQUENCES):
        r = got[check_id]
        assert (r.fetch_status, r.deciding_attempt, r.date_text, r.n_requests) == (
            status, attempt, text, len(_seq)), check_id


def _python_day(text, lenient):
    """Calendar check by Python's datetime, for comparison."""
    import re as _re

    if text is None:
        return None
    t = text.strip(WHITESPACE) if lenient else text
    time_part = r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?" if lenient else ""
    m = _re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})" + time_part, t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


_DATEISH = st.text(alphabet=list("0123456789-:T. \t") + [" ", "\n"], min_size=0, max_size=22)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(_DATEISH, st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
                                               st.integers(0, 2999), st.integers(0, 13), st.integers(0, 32),
                                               st.sampled_from(["", " 07:12", "T23:59:59.5", " 24:00", " "]))),
                min_size=30, max_size=30))
def test_dates_agree_with_python_calendar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    rows = df.select("i", CF.strict_date("v").alias("s"), CF.coerce_date("v").alias("c")).orderBy("i").collect()
    for r, t in zip(rows, texts):
        assert r.s == _python_day(t, False), t
        assert r.c == _python_day(t, True), t
