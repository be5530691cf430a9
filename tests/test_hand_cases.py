"""Jobs on a few made-up rows, with results worked out by hand from the rules."""

import datetime as dt

import pytest

from changewatch import schemas
from changewatch.plans import jobs

HISTORY = [
    (1, "A", "2019-01-01", "2020-01-01"), (2, " A", "2019-01-01", "2024-06-01"), (3, "B", "N/A", "2024-01-01"), (4, "C", "2018-05-05", ""),
    (5, "C", "2017-05-05", "2024-12-31"), (6, "D", "2016-02-30", None), (7, "A", "2020-02-02", "2025-01-02"),
]
WATCHLIST = [(1, "f", 1, "A "), (2, "f", 2, "A"), (3, "g", 1, "　A"), (4, "g", 2, None), (5, "g", 3, " \t"), (6, "g", 4, "0"), (7, "g", 5, "B"), (8, "f", 3, "b")]
#: Event, run, code, date text and status.
FEED = [
    (1, 1, "A", "2020-02-02", "OK"), (2, 1, "B", "2021-01-01", "OK"), (2, 1, "B", "2021-01-01", "OK"), (3, 1, "E", None, "FAILED"),
    (4, 2, "A ", "2019-12-12", "OK"), (5, 2, "E", None, "NOT_FOUND"), (6, 3, "B", "2022-01-01", "OK_FALLBACK"),
    (7, 4, "E", None, "HTTP_503"), (8, 4, "C", None, "NO_E_PM"), (9, 4, "A", "2019-12-12", "OK"), (15, 4, "K", None, "NO_E_PM"), (16, 4, "K ", None, "NO_E_PM"),
    (10, 5, "F", "2020-13-01", "OK"), (11, 5, "G", "x", "NOT_FOUND"), (12, 5, "H", None, "HTTP_50"), (13, 5, "H", None, "OK"), (14, 5, "H", None, "REQUEST_ERR: "),
]
#: Check, code, attempt, HTTP status, error and page; all in run 6.
REQUESTS = [
    (100, "B", 1, 503, None, ""), (100, "B", 2, None, "ReadTimeout", None), (100, "B", 3, 200, None, "Product Monograph Date: 2022-01-01"), (100, "B", 1, 503, None, ""),
    (101, "E", 1, 200, None, "Veterinary Monograph Date: 2023-13-45"),
    *[(102, "C", n, 403, None, "") for n in range(1, 6)], (102, "C", 6, 200, None, "on 2018-05-06, not 2019-01-01"),
    (103, "I", 1, 404, None, ""), (103, "I", 2, 200, None, "Product Monograph Date: 2022-01-01"),
    (104, "J", 2, 200, "SSLError", None), (105, "L", 1, None, "SSLError", None),
]


def day(run):
    return dt.date(2025, 3, run)


def date(text):
    return dt.date.fromisoformat(text)


BACKWARD = ("A", 2, date("2019-12-12"), date("2020-02-02"), day(2), "u", "OK")
FIRST = ("B", 1, date("2021-01-01"), None, day(1), "u", "OK")
LAST_RESORT = [("B", 3, date("2022-01-01"), date("2021-01-01"), day(3), "u", "OK_FALLBACK"),
               ("C", 6, date("2018-05-06"), date("2018-05-05"), day(6), "u", "OK_FALLBACK")]

EXPECTED = {
    "watchlist_ingest": [("A", 3, 2, 1), ("0", 1, 1, 6), ("B", 1, 1, 7), ("b", 1, 1, 8)],
    "watchlist_rejects": [(4, "g", 2, "null"), (5, "g", 3, "blank")],
    "distinct_codes": [("A",), ("0",), ("B",), ("b",)],
    "unchecked_watch_codes": [("0", 1), ("b", 1)],
    "history_bad_rows": [(3, "B", "N/A", "2024-01-01", "pm_update_date"), (4, "C", "2018-05-05", "", "detected_on"), (6, "D", "2016-02-30", None, "both")],
    "state_as_of_date": [("A", date("2019-01-01"), date("2024-06-01")), ("B", None, date("2024-01-01")), ("C", date("2017-05-05"), date("2024-12-31"))],
    "repeated_history_lines": [("A", date("2019-01-01"), 2, date("2020-01-01"), date("2024-06-01"))],
    "unwatched_history_codes": [("C", 2, date("2024-12-31")), ("D", 1, None)],
    "feed_bad_events": [(10, 5, "F", "OK", "2020-13-01", "date"), (11, 5, "G", "NOT_FOUND", "x", "date"), (12, 5, "H", "HTTP_50", None, "status"), (14, 5, "H", "REQUEST_ERR: ", None, "status")],
    "status_counts_per_run": [
        (1, "OK", 2, 2), (1, "FAILED", 1, 1), (2, "OK", 1, 1), (2, "NOT_FOUND", 1, 1), (3, "OK_FALLBACK", 1, 1), (4, "HTTP_503", 1, 1), (4, "NO_E_PM", 3, 2),
        (4, "OK", 1, 1), (5, "OK", 2, 2), (5, "NOT_FOUND", 1, 1), (5, "HTTP_50", 1, 1), (5, "REQUEST_ERR: ", 1, 1),
    ],
    "first_sightings": [FIRST],
    "backward_changes": [BACKWARD],
    "fallback_changes": LAST_RESORT,
    "change_kind_counts": [(1, day(1), 1, 0, 0), (2, day(2), 0, 0, 1), (3, day(3), 0, 1, 0), (6, day(6), 0, 1, 0)],
    "code_change_frequency": [("A", 1, 1, 2, 2, date("2019-12-12")), ("B", 2, 0, 1, 3, date("2022-01-01")), ("C", 1, 0, 6, 6, date("2018-05-06"))],
    "run_summary_all_runs": [(1, day(1), 3, 2, 1), (2, day(2), 2, 1, 1), (3, day(3), 1, 1, 1), (4, day(4), 4, 1, 0), (5, day(5), 3, 0, 0), (6, day(6), 6, 2, 1)],
    "pm_date_timeline": [
        ("A", [date("2019-01-01"), date("2019-01-01"), date("2020-02-02"), date("2019-12-12")], 4, date("2019-12-12")),
        ("B", [date("2021-01-01"), date("2022-01-01")], 3, date("2022-01-01")),
        ("C", [date("2018-05-05"), date("2017-05-05"), date("2018-05-06")], 3, date("2018-05-06")), ("D", [], 1, None),
    ],
    # Run 3 didn't check E, which doesn't break its streak.
    "consecutive_failure_streaks": [("E", 1, 6, 4, "OK")],
    "no_monograph_products": [("K", 4, day(4))],
    "error_rows_all_runs": [(1, "E", "FAILED", day(1)), (6, "L", "REQUEST_ERR: SSLError", day(6))],
    "check_retry_cost": [(100, "B", 6, 3, 2, 14, False), (101, "E", 6, 1, 0, 0, False), (102, "C", 6, 6, 5, 60, True), (103, "I", 6, 2, 0, 0, False), (104, "J", 6, 1, 0, 0, False), (105, "L", 6, 1, 0, 0, False)],
    "attempt_log_violations": [(103, "after_decision"), (104, "attempt_gap"), (104, "both_or_neither")],
    "status_counts_fetch_log": [(6, "OK", 2, 2, 4), (6, "OK_FALLBACK", 1, 1, 6), (6, "HTTP_404", 1, 1, 2), (6, "NOT_FOUND", 1, 1, 1), (6, "REQUEST_ERR: SSLError", 1, 1, 1)],
    "run_duration_health": [
        (1, day(1), "completed", 60.0, 3, 3.0), (2, day(2), "completed", 120.0, 2, 1.0), (3, day(3), "completed", 180.0, 1, 1 / 3), (4, day(4), "completed", 240.0, 5, 1.25),
        (5, day(5), "completed", 300.0, 5, 1.0), (6, day(6), "aborted", None, 6, None),
    ],
    "request_latency_per_run": [(6, "2xx", 5, 1.0, 1), (6, "4xx", 6, 1.0, 1), (6, "5xx", 1, 1.0, 1), (6, "error", 2, 1.0, 1)],
    # Six codes at 2.5 s, one extra pause of 8 s and the back-off of the retries.
    "run_request_budget": [(6, 6, 14, 74, 1, 97.0)],
    "stale_products": [("0", None, None, None), ("A", date("2019-12-12"), 2, (day(6) - date("2019-12-12")).days), ("b", None, None, None)],
    # The latest run checked no A; line 4 has no detection day and so counts as the latest of C.
    "attach_last_known": [
        ("B", date("2022-01-01"), "OK", None), ("C", date("2018-05-06"), "OK_FALLBACK", date("2018-05-05")), ("E", None, "OK", None), ("I", None, "HTTP_404", None),
        ("J", None, "NOT_FOUND", None), ("L", None, "REQUEST_ERR: SSLError", None),
    ],
    "changed_rows": [("B", date("2022-01-01"), day(6), "u")],
    "alert_rows": [("B", date("2022-01-01"), "u")],
    "history_append": [
        ("A", date("2019-01-01"), date("2020-01-01"), "u", 0), ("A", date("2019-01-01"), date("2024-06-01"), "u", 0), ("B", None, date("2024-01-01"), "u", 0),
        ("C", date("2018-05-05"), None, "u", 0), ("C", date("2017-05-05"), date("2024-12-31"), "u", 0), ("D", None, None, "u", 0),
        ("A", date("2020-02-02"), date("2025-01-02"), "u", 0), ("B", date("2022-01-01"), day(6), "u", 6),
    ],
    "extraction_rule_mix_per_run": [(6, "product", 1, 0), (6, "veterinary", 1, 1), (6, "fallback", 1, 0), (6, "none", 1, 1), (6, "no_page", 2, 2)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = dt.datetime(2025, 3, 1)
    tables = {
        "monograph_history": ([(*row, "u") for row in HISTORY], schemas.LEGACY_HISTORY),
        "watchlist": ([(*row, None, None, None, None) for row in WATCHLIST], schemas.WATCHLIST),
        "check_feed": ([(e, run, code, "u", text, status, day(run), at) for e, run, code, text, status in FEED], schemas.CHECK_FEED),
        "monitor_runs": ([(run, day(run), at, None if run == 6 else at + dt.timedelta(minutes=run), "schedule", "aborted" if run == 6 else "completed", "u{code}", 5) for run in range(1, 7)], schemas.MONITOR_RUNS),
        "page_fetches": ([(check * 8 + n, check, 6, code, day(6), n, at, "u", http, error, 1, body) for check, code, n, http, error, body in REQUESTS], schemas.PAGE_FETCHES),
    }
    path = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, folder, name):
    assert sorted(map(str, (tuple(r) for r in getattr(jobs, name)(spark, folder).collect()))) == sorted(map(str, EXPECTED[name]))
