"""Fetching through an in-process stub transport: no network, no waiting."""

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from changewatch.operators.requests import observation_project, resolve_attempts
from changewatch.sources.fetch import fetch_check, fetch_in_parts, fetch_to_log, new_checks, page_fetch

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ReadTimeout(Exception):
    pass


class SSLError(Exception):
    pass


# Scripted answers per code, made up for the test: each item is a status
# with a page, or an exception class to raise.
SCRIPTS = {
    "001": [(503, ""), ReadTimeout, (200, "Product Monograph Date: 2024-03-01")],
    "002": [(429, ""), (504, "")],
    "003": [SSLError],
    "004": [(403, "")] * 5 + [(200, "x 2019-05-05 y 2020-01-01")],
    "005": [(500, "")] * 5 + [ReadTimeout],
    "006": [(200, "Electronic product monograph is not available")],
}
EXPECTED = {"001": ("OK", "2024-03-01"), "002": ("HTTP_504", None),
            "003": ("REQUEST_ERR: SSLError", None), "004": ("OK_FALLBACK", "2019-05-05"),
            "005": ("FAILED", None), "006": ("NO_E_PM", None)}


def stub_factory():
    calls = {}

    def transport(url):
        code = url.rsplit("=", 1)[1]
        i = calls.get(code, 0)
        calls[code] = i + 1
        answer = SCRIPTS[code][i]
        if isinstance(answer, type):
            raise answer("made up for the test")
        return answer

    return transport


def test_fetch_check_back_off():
    waits = []
    reqs = fetch_check("https://h.example.org/?code=004", stub_factory(), 5, waits.append)
    assert [r["attempt"] for r in reqs] == [1, 2, 3, 4, 5, 6]
    assert waits == [4, 8, 12, 16, 20]


def test_page_fetch_resolves_like_the_log(spark, scratch):
    codes = spark.createDataFrame([(c,) for c in SCRIPTS] + [(" 001\t",), (None,)], "drug_code string")
    log = page_fetch(codes, 7, dt.date(2025, 1, 2), "https://h.example.org/dpd?code={code}",
                     stub_factory, sleep=lambda s: None, partitions=2)
    stored = fetch_to_log(log, f"{scratch}/fetches")
    assert stored.select("drug_code").distinct().count() == len(SCRIPTS)
    obs = {r.drug_code: (r.fetch_status, r.pm_update_date and r.pm_update_date.isoformat())
           for r in observation_project(resolve_attempts(stored)).collect()}
    assert obs == EXPECTED
    n, n_fallback = stored.count(), stored.where(F.col("attempt") == 6).count()
    assert n_fallback == 2
    # a retried run replaces its own partition and keeps one copy
    again = fetch_to_log(page_fetch(codes, 7, dt.date(2025, 1, 2), "https://h.example.org/dpd?code={code}",
                                    stub_factory, sleep=lambda s: None), f"{scratch}/fetches")
    assert again.count() == n


class Counted:
    """A transport that notes each page it is asked for and fails once, at a given page."""

    def __init__(self, notes, fails_at=None):
        self.notes, self.fails_at = notes, fails_at

    def __call__(self):
        def transport(url):
            code = url.rsplit("=", 1)[1]
            if code == self.fails_at:
                raise KeyboardInterrupt  # the worker dies; it isn't an answer of the site
            with open(self.notes, "a") as notes:
                notes.write(f"{code}\n")
            return 200, f"Product Monograph Date: 2024-01-{int(code) + 1:02d}"

        return transport


def test_a_stop_repeats_only_the_part_it_hit(spark, scratch):
    codes = [f"{k:03d}" for k in range(20)]
    rows = [(c, 7, dt.date(2025, 1, 2), "https://h.example.org/dpd?code={code}") for c in codes]
    checks = new_checks(spark.createDataFrame(rows, "drug_code string, run_id long, run_date date, url_template string"))
    args = {"codes_per_part": 5, "sleep": lambda s: None, "min_interval": 0}
    with pytest.raises(Exception):
        fetch_in_parts(checks, f"{scratch}/log", Counted(f"{scratch}/notes", "013"), **args)
    log = fetch_in_parts(checks, f"{scratch}/log", Counted(f"{scratch}/notes"), **args)
    assert sorted(r.drug_code for r in log.collect()) == codes
    asked = open(f"{scratch}/notes").read().split()
    assert set(asked) == set(codes) and {c for c in codes if asked.count(c) > 1} <= {"010", "011", "012"}
    assert fetch_in_parts(checks, f"{scratch}/log", Counted(f"{scratch}/notes", "000"), **args).count() == 20
