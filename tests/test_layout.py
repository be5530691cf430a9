"""Logs stored partitioned by run give the same results as single files."""

import shutil

import pytest

from changewatch.plans import jobs
from changewatch.sources.tables import read_table, write_by_run


@pytest.fixture(scope="module")
def partitioned(spark, data_dir, tmp_path_factory):
    src = f"{data_dir}/sf0.01"
    out = str(tmp_path_factory.mktemp("by_run"))
    for name in ("watchlist", "monitor_runs", "monograph_history"):
        shutil.copy(f"{src}/{name}.parquet", f"{out}/{name}.parquet")
    for name in ("check_feed", "page_fetches"):
        write_by_run(read_table(spark, src, name), f"{out}/{name}.parquet")
    return src, out


@pytest.mark.parametrize("job", ["monitor_run_latest", "monitor_run", "feed_dedup",
                                 "fetch_log_dedup", "monitor_backfill", "attach_last_known"])
def test_same_results_on_partitioned_logs(spark, partitioned, job):
    src, out = partitioned
    a = getattr(jobs, job)(spark, src)
    b = getattr(jobs, job)(spark, out)
    assert a.columns == b.columns and a.schema == b.schema
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
