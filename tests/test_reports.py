"""Reports and checks on hand-made rows. All rows here are made up for the test."""

import datetime as dt
import io
import zipfile

from changewatch import schemas
from changewatch.operators import audit, report, watch
from changewatch.plans import cycle


D, T = dt.date, dt.datetime


def test_errors_are_request_errors_and_failures_only(spark):
    statuses = ["OK", "NOT_FOUND", "HTTP_404", "HTTP_504", "REQUEST_ERR: SSLError", "FAILED", None]
    rows = [(str(i), None, None, s, None, None, 0) for i, s in enumerate(statuses)]
    assert sorted(r.drug_code for r in cycle.error_rows(spark.createDataFrame(rows, schemas.SNAPSHOT)).collect()) == ["4", "5"]


def test_summary_of_an_empty_snapshot_is_zeros(spark):
    assert [tuple(r) for r in cycle.run_summary(spark.createDataFrame([], schemas.SNAPSHOT)).collect()] == [(0, 0, 0)]


def test_events_are_late_after_the_next_run_has_started(spark):
    runs = spark.createDataFrame([(1, T(2025, 1, 1)), (4, T(2025, 1, 2)), (9, T(2025, 1, 3))], "run_id long, started_at timestamp")
    late = T(2025, 1, 2, 0, 1)
    feed = spark.createDataFrame([(1, 1, "a", T(2025, 1, 2)), (2, 1, "a", late), (2, 1, "a", late), (3, 4, "a", late), (4, 9, "a", T(2026, 1, 1))],
                                 "event_id long, run_id long, drug_code string, received_at timestamp")
    assert [(r.event_id, r.lateness_seconds) for r in audit.late_feed_events(feed, runs).collect()] == [(2, 60)]


def test_host_budget_counts_each_log_apart_and_copies_once(spark):
    schema = "fetch_id long, check_id long, run_id long, attempt int, requested_at timestamp, url string, http_status int, error_class string"
    at = lambda s: T(2025, 1, 1, 0, 0, s)
    pages = [(1, 1, 7, 1, at(0), "https://A.example.org:443/x?y=http://other", 503, None), (2, 1, 7, 6, at(1), "https://a.example.org", 503, None)]
    sites = [(1, 1, 7, 2, at(5), "http://a.example.org/z", None, "ReadTimeout"), (3, 2, 7, 1, at(9), "HTTP://b.example.org", 200, None)]
    found = audit.host_request_budget(spark.createDataFrame(pages + pages[:1], schema), spark.createDataFrame(sites + sites, schema))
    assert sorted(map(tuple, found.collect())) == [(7, "a.example.org", 2, 3, 14, 5.0, 2.5, False), (7, "b.example.org", 1, 1, 0, 0.0, 0.0, False)]


def test_alerts_go_to_every_file_that_lists_the_code(spark):
    changes = spark.createDataFrame([(1, "7", D(2025, 1, 1), None, "u"), (1, "8", D(2025, 1, 1), None, "u")],
                                    "run_id long, drug_code string, pm_update_date date, pm_update_date_old date, dpd_url string")
    sheet = [(3, "f", " 7 ", "late", "x"), (2, "f", "7", None, "y"), (5, "g", "7\u3000", "G", None), (6, "g", "07", "H", None), (7, "g", None, "H", None)]
    found = watch.alerts_by_file(changes, spark.createDataFrame(sheet, "row_id long, source_file string, Drug_code string, brand_name string, company string"))
    assert sorted((r.source_file, r.drug_code, r.brand_name, r.company) for r in found.collect()) == [("f", "7", None, "y"), ("g", "7", "G", None)]


def _workbook(rows: str, shared: str = "") -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="a" r:id="r2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}">{shared}</sst>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, text in parts.items():
            file.writestr(name, text)
    return out.getvalue()


def test_streaks_need_three_observed_runs_without_a_date(spark):
    rows = [(run, code, D(2025, 1, 1) if ok else None, "OK" if ok else "FAILED") for code, seen in {"a": "1000", "b": "1001", "c": "00"}.items() for run, ok in enumerate(map(int, seen), 5)]
    frame = spark.createDataFrame([(r, c, f"u{c}", d, s, D(2025, 1, 1)) for r, c, d, s in rows],
                                  "run_id long, drug_code string, dpd_url string, pm_update_date date, fetch_status string, checked_on date")
    assert [r.drug_code for r in report.failure_streaks(frame).collect()] == ["a"]
