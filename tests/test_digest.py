"""HTML digests: parsed back and compared with the changes they list."""

import datetime as dt
import html
import re
from collections import defaultdict

from changewatch.operators.report import alert_digest
from changewatch.plans import jobs

ROW = re.compile(r"<tr><td>(.*?)</td><td>(.*?)</td><td><a href=\"(.*?)\">(.*?)</a></td></tr>")


def _parse(doc):
    return [(html.unescape(c), d, html.unescape(h), html.unescape(t)) for c, d, h, t in ROW.findall(doc)]


def test_digest_per_run_lists_every_change_in_code_order(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    digests = {r.run_id: r for r in jobs.alert_digest_all_runs(spark, folder).collect()}
    expected = defaultdict(list)
    for c in jobs._backfill_changes(spark, folder).collect():
        expected[c.run_id].append((c.drug_code, c.pm_update_date.isoformat(), c.dpd_url, c.dpd_url))
    assert set(digests) == set(expected)
    for run, rows in expected.items():
        d = digests[run]
        assert d.n_changes == len(rows)
        assert _parse(d.html) == sorted(rows)


def test_latest_digest(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    snap = jobs._latest_snapshot(spark, folder).where("has_changed = 1").collect()
    got = jobs.alert_digest(spark, folder).collect()
    assert len(got) == (1 if snap else 0)
    if snap:
        assert got[0].n_changes == len(snap)
        assert [r[0] for r in _parse(got[0].html)] == sorted(r.drug_code for r in snap)


def test_escaping_and_no_digest_without_changes(spark):
    # Rows made up for the test, with markup characters in the values.
    rows = [("a&<b>", dt.date(2024, 1, 2), 'https://x.example.org/?a="1"&b=\'2\'', 1),
            ("007", dt.date(2024, 1, 3), None, 1)]
    df = spark.createDataFrame(rows, "drug_code string, pm_update_date date, dpd_url string, run_id int")
    (d,) = alert_digest(df, ["run_id"]).collect()
    assert "a&amp;&lt;b&gt;" in d.html and "&quot;1&quot;&amp;b=&#39;2&#39;" in d.html
    assert "<b>" not in d.html
    assert [r[0] for r in _parse(d.html)] == ["007", "a&<b>"]
    assert alert_digest(df.where("run_id = 2"), ["run_id"]).count() == 0
