"""Resuming aborted runs, and runs that keep their history in a CSV. All rows are made up for the test."""

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from changewatch import schemas
from changewatch.plans import resume
from changewatch.plans.cycle import run_csv_cycle
from changewatch.sources import history
from changewatch.sources.fetch import new_checks, request_checks
from changewatch.sources.tables import write_by_run

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = dt.date(2025, 1, 2)
AT = dt.datetime(2025, 1, 2)
URL = "https://h.example.org/?code={code}"


def page(date: str) -> str:
    return f"Product Monograph Date: {date}"


def answering_factory():
    return lambda url: (200, "Product Monograph Date: 2024-03-01")


def request(fetch_id, run_id, code, body, status=200, attempt=1):
    return (fetch_id * 8 + attempt, fetch_id, run_id, code, DAY, attempt, AT, "stored", status, None, 5, body)


def tables(spark):
    runs = spark.createDataFrame([(5, DAY, URL, "aborted"), (6, DAY, URL, "completed"), (9, DAY, URL, "aborted")],
                                 "run_id long, run_date date, url_template string, status string")
    watchlist = spark.createDataFrame([(i, "f", i, c) for i, c in enumerate(["a", " b", "b", "c", None])],
                                      "row_id long, source_file string, sheet_row int, Drug_code string")
    feed = spark.createDataFrame([], schemas.CHECK_FEED)
    log = [request(1, 5, "a", page("2020-01-01")), request(3, 6, "b ", page("2021-01-01")), request(2, 6, "b", "", 404),
           request(4, 6, "a", page("2022-01-01"))]
    return runs, watchlist, feed, spark.createDataFrame(log + log[2:3], schemas.PAGE_FETCHES)


def observed(runs, feed, path):
    return {r.drug_code: (r.fetch_status, str(r.pm_update_date), r.dpd_url, r.resumed)
            for r in resume.completed_observations(runs, feed, path).collect()}


def test_resuming_checks_only_what_is_left_and_only_once(spark, scratch):
    runs, watchlist, feed, fetches = tables(spark)
    path, asked = f"{scratch}/log", []

    def answer(checks):
        asked.append({r.drug_code for r in checks.collect()})
        return resume.stored_answers(checks, fetches)

    write_by_run(fetches, path)
    stored = {tuple(r) for r in resume.read_request_log(spark, path).collect()}
    resume.resume_aborted_runs(runs, watchlist, feed, path, answer)
    found = observed(runs, feed, path)
    assert found == {"a": ("OK", "2020-01-01", "stored", False),
                     "b": ("HTTP_404", "None", "https://h.example.org/?code=b", True),
                     "c": ("FAILED", "None", "https://h.example.org/?code=c", True)}
    assert stored == {tuple(r) for r in resume.read_request_log(spark, path).where("not resumed").collect()}
    resume.resume_aborted_runs(runs, watchlist, feed, path, answer)
    assert asked == [{"b", "c"}, set()]
    assert observed(runs, feed, path) == found


def test_resuming_from_the_site(spark, scratch):
    runs, watchlist, feed, fetches = tables(spark)
    write_by_run(fetches, f"{scratch}/log")
    resume.resume_aborted_runs(runs, watchlist, feed, f"{scratch}/log",
                               lambda checks: request_checks(checks, answering_factory, sleep=lambda s: None))
    found = observed(runs, feed, f"{scratch}/log")
    assert {code: row[:2] for code, row in found.items()} == {
        "a": ("OK", "2020-01-01"), "b": ("OK", "2024-03-01"), "c": ("OK", "2024-03-01")}


def test_csv_history_is_the_only_state(spark, scratch):
    runs, watchlist, _, _ = tables(spark)
    old = [(1, "a", dt.date(2019, 1, 1), None, 'say "hi", \\'), (2, "b", dt.date(2021, 1, 1), DAY, None), (3, None, None, None, "")]
    old = spark.createDataFrame(old, "line_no long, drug_code string, pm_update_date date, detected_on date, dpd_url string")
    path = f"{scratch}/history"
    history.write_csv_run(old, path, 0, order="line_no")
    obs = spark.createDataFrame([("a", "u", dt.date(2020, 1, 1), "OK"), ("b", "u", dt.date(2020, 1, 1), "OK")],
                                "drug_code string, dpd_url string, pm_update_date date, fetch_status string")
    for run in (5, 6, 6):
        run_csv_cycle(watchlist, obs, runs, path, f"{scratch}/snapshot", run)
    lines = [tuple(r) for r in history.read_legacy_csv(spark, path).orderBy("line_no").collect()]
    assert lines[0] == (1, "a", "2019-01-01", None, 'say "hi", \\')
    # The undated line of "a" stays the latest, so its change is reported in each run.
    assert [line[:3] for line in lines[1:]] == [(2, "b", "2021-01-01"), (3, None, None), (4, "a", "2020-01-01"),
                                                (5, "b", "2020-01-01"), (6, "a", "2020-01-01")]


def test_a_first_run_without_changes_leaves_a_readable_history(spark, scratch):
    runs, watchlist, _, _ = tables(spark)
    none = spark.createDataFrame([], "drug_code string, dpd_url string, pm_update_date date, fetch_status string")
    for run in (5, 6):
        assert run_csv_cycle(watchlist, none, runs, f"{scratch}/history", f"{scratch}/snapshot", run).count() == 3
    assert history.read_legacy_csv(spark, f"{scratch}/history").count() == 0


def test_codes_are_requested_once_in_each_run(spark):
    codes = spark.createDataFrame([(1, "a"), (1, "a "), (2, "a"), (1, " "), (1, None)], "run_id long, drug_code string")
    checks = new_checks(codes.withColumns({"run_date": F.lit(DAY), "url_template": F.lit(URL)}))
    assert sorted((r.run_id, r.drug_code) for r in checks.collect()) == [(1, "a"), (2, "a")]
