"""Sources and sinks: round trips, retries and resumed backfills."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from changewatch import schemas
from changewatch.operators.watch import MissingCodeColumn, watchlist_ingest, watchlist_scan
from changewatch.plans import backfill, cycle
from changewatch.sources import history as history_io
from changewatch.sources import snapshot as snapshot_io

D = dt.date


def _snapshot(spark):
    # Snapshot rows made up for the test: leading zeros, padding, commas,
    # quotes and a status with a trailing space.
    rows = [("007", "https://x.example.org/?code=007", D(2024, 1, 2), "OK", D(2025, 1, 1), None, 1),
            ("100", None, None, "REQUEST_ERR: ", D(2025, 1, 1), D(2020, 5, 5), 0),
            ("20", "u,with,commas", None, "HTTP_404", D(2025, 1, 1), None, 0),
            (" 5", 'q"uote', D(2024, 1, 3), "OK", D(2025, 1, 1), D(2024, 1, 3), 0)]
    return spark.createDataFrame(rows, schemas.SNAPSHOT)


def test_snapshot_round_trip(spark, scratch):
    snap = _snapshot(spark)
    path = f"{scratch}/snap"
    snapshot_io.snapshot_sink(snap, path)
    assert sorted(map(repr, snapshot_io.snapshot_scan(spark, path).collect())) == \
        sorted(map(repr, snap.collect()))
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path))
                   if f.endswith(".csv")][0]).readline().strip()
    assert header == ",".join(schemas.SNAPSHOT_COLUMNS)


def test_snapshot_overwrite_replaces(spark, scratch):
    path = f"{scratch}/snap"
    snapshot_io.snapshot_sink(_snapshot(spark), path)
    snapshot_io.snapshot_sink(_snapshot(spark).limit(1), path)
    assert snapshot_io.snapshot_scan(spark, path).count() == 1


def test_snapshot_scan_binds_by_name(spark, scratch):
    path = f"{scratch}/reordered"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as f:
        f.write("has_changed,pm_update_date_old,checked_on,fetch_status,pm_update_date,dpd_url,drug_code\n")
        f.write("1,,2025-01-01,OK,2024-01-02,u,007\n")
    row = snapshot_io.snapshot_scan(spark, path).first()
    assert (row.drug_code, row.has_changed, row.pm_update_date, row.pm_update_date_old) == \
        ("007", 1, D(2024, 1, 2), None)


def test_publish_is_ordered_as_text(spark, scratch):
    out = snapshot_io.snapshot_publish(_snapshot(spark), f"{scratch}/pub")
    assert [r.drug_code for r in out.collect()] == [" 5", "007", "100", "20"]


def test_history_scan_missing_path_is_empty(spark, scratch):
    df = history_io.history_scan(spark, f"{scratch}/nothing.csv")
    assert df.count() == 0
    assert df.columns == ["line_no", "drug_code", "pm_update_date", "detected_on", "dpd_url"]


def test_history_scan_csv_keeps_codes_as_text(spark, scratch):
    path = f"{scratch}/h.csv"
    with open(path, "w") as f:
        f.write("drug_code,pm_update_date,detected_on,dpd_url\n007, 2024-01-01 00:00:00,N/A,u\n")
    row = history_io.history_scan(spark, path).first()
    assert (row.drug_code, row.pm_update_date, row.detected_on) == ("007", D(2024, 1, 1), None)


def test_watchlist_needs_exact_column(spark):
    ok = spark.createDataFrame([(1, "f", 2, " 7 ")], "row_id long, source_file string, sheet_row int, Drug_code string")
    assert watchlist_scan(ok).first().Drug_code == " 7 "
    bad = ok.withColumnRenamed("Drug_code", "drug_code")
    with pytest.raises(MissingCodeColumn):
        watchlist_scan(bad)
    with pytest.raises(MissingCodeColumn):
        watchlist_ingest(bad.withColumnRenamed("drug_code", "DRUG_CODE"))


def test_retried_run_keeps_one_copy(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = {n: spark.read.parquet(f"{folder}/{n}.parquet")
         for n in ("watchlist", "page_fetches", "monitor_runs", "monograph_history")}
    run_id = t["page_fetches"].agg(F.max("run_id")).first()[0]
    args = (t["watchlist"], t["page_fetches"], t["monitor_runs"], f"{scratch}/log", f"{scratch}/snap", run_id)
    first = cycle.run_fetch_log_cycle(*args, legacy=t["monograph_history"])
    snap1 = sorted(map(repr, first.snapshot.collect()))
    n1 = first.changes.count()
    second = cycle.run_fetch_log_cycle(*args)
    assert sorted(map(repr, second.snapshot.collect())) == snap1
    log = history_io.read_log(spark, f"{scratch}/log")
    assert log.where(F.col("run_id") == run_id).count() == n1 > 0
    assert log.where(F.col("run_id") == 0).count() == t["monograph_history"].count()
    summary = second.summary.first()
    assert summary.changes == n1 and summary.codes_tested == second.snapshot.count()


def test_backfill_resumes_without_repeats(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.01"
    feed = spark.read.parquet(f"{folder}/check_feed.parquet")
    fetches = spark.read.parquet(f"{folder}/page_fetches.parquet")
    legacy = spark.read.parquet(f"{folder}/monograph_history.parquet")
    expected = sorted(map(repr, backfill.monitor_backfill(feed, fetches, legacy)
                          .select(*schemas.CHANGE.fieldNames()).collect()))
    runs = sorted(r.run_id for r in feed.select("run_id").union(fetches.select("run_id")).distinct().collect())
    mid = runs[len(runs) // 2]
    log = f"{scratch}/log"
    backfill.backfill_to_log(spark, feed, fetches, legacy, log, last_run=mid, runs_per_job=7)
    # a stop after the first part; the second call resumes and repeats nothing
    out = backfill.backfill_to_log(spark, feed, fetches, legacy, log, runs_per_job=11)
    got = sorted(map(repr, out.select(*schemas.CHANGE.fieldNames()).collect()))
    assert got == expected
    again = backfill.backfill_to_log(spark, feed, fetches, legacy, log)
    assert again.count() == len(expected)


def test_history_export_reads_back_in_order(spark, scratch, data_dir):
    from changewatch.operators.reduce import with_position
    from changewatch.operators.state import legacy_history_import

    legacy = spark.read.parquet(f"{data_dir}/odd/monograph_history.parquet")
    typed = legacy_history_import(legacy).select(*schemas.HISTORY_CSV_COLUMNS, "line_no")
    rows = with_position(typed.repartition(3), ["line_no"]).drop("line_no")
    back = history_io.export_history_csv(rows, f"{scratch}/csv")
    assert sorted(map(repr, back.collect())) == sorted(
        map(repr, rows.select(*schemas.HISTORY_CSV_COLUMNS).collect()))
    lines = []
    for part in sorted(glob.glob(f"{scratch}/csv/part-*.csv")):
        with open(part) as f:
            head, *body = f.read().splitlines()
            assert head == ",".join(schemas.HISTORY_CSV_COLUMNS)
            lines += body
    codes = [r.drug_code for r in rows.orderBy("pos").collect()]
    assert len(lines) == len(codes)
    assert [ln.split(",")[0].strip('"') for ln in lines] == codes


FEED = ("event_id long, run_id long, drug_code string, dpd_url string, pm_update_date string, "
        "fetch_status string, checked_on date, received_at timestamp")


def _feed(spark, *rows):
    """Made-up feed events: run, code and date text, null for a failed check."""
    return spark.createDataFrame(
        [(i, run, code, f"u{code}", day, "OK" if day else "NOT_FOUND", D(2025, 1, run), None)
         for i, (run, code, day) in enumerate(rows)], FEED)


def _no_history(spark):
    return spark.createDataFrame([], schemas.LEGACY_HISTORY)


def test_rerun_without_changes_leaves_no_rows(spark, scratch):
    paths = (f"{scratch}/log", f"{scratch}/snap", 3)
    args = {"legacy": _no_history(spark), "report_path": f"{scratch}/report"}
    first = cycle.run_feed_cycle(_feed(spark, (3, "a", "2024-01-01")), *paths, **args)
    assert first.changes.count() == 1 and first.errors.count() == 0
    again = cycle.run_feed_cycle(_feed(spark, (3, "a", None)), *paths, **args)
    assert again.changes.count() == 0 and tuple(again.summary.first()) == (1, 0, 0)
    assert history_io.read_log(spark, f"{scratch}/log").count() == 0


def test_backfill_replays_runs_after_a_late_one(spark, scratch):
    feed = _feed(spark, (1, "a", "2024-01-01"), (2, "a", "2024-01-01"), (2, "b", "2024-05-05"))
    log = f"{scratch}/log"
    backfill.backfill_to_log(spark, feed, None, _no_history(spark), log, first_run=2)
    out = backfill.backfill_to_log(spark, feed, None, _no_history(spark), log)
    assert sorted((r.run_id, r.drug_code) for r in out.collect()) == [(1, "a"), (2, "b")]


def test_backfill_imports_again_after_a_stop(spark, scratch):
    line = spark.createDataFrame([(1, "a", "2024-01-01", "2024-02-01", "u")], schemas.LEGACY_HISTORY)
    os.makedirs(f"{scratch}/log")  # what a stopped import may leave
    out = backfill.backfill_to_log(spark, _feed(spark, (1, "a", "2024-01-01")), None, line, f"{scratch}/log")
    assert out.count() == 0


def test_exported_history_can_be_imported_in_order(spark, scratch):
    rows = spark.createDataFrame([(k, f"{k:03d}", None, D(2025, 1, 1), "u" * (k % 7)) for k in range(1, 200)],
                                 "pos int, drug_code string, pm_update_date date, detected_on date, dpd_url string")
    history_io.export_history_csv(rows.repartitionByRange(5, "pos").sortWithinPartitions("pos"), f"{scratch}/history_csv")
    found = history_io.history_scan(spark, f"{scratch}/history_csv").orderBy("line_no").collect()
    assert [(r.line_no, r.drug_code) for r in found] == [(k, f"{k:03d}") for k in range(1, 200)]


class Stopped(Exception):
    pass


def _stop_after(monkeypatch, writes):
    """Make the given number of writes work and the next one fail halfway: files are there, their commit isn't."""
    from pyspark.sql.readwriter import DataFrameWriter

    left, plain = [writes], DataFrameWriter.parquet

    def write(self, path, *args, **kwargs):
        if left[0] == 0:
            if "_commits" not in path:
                plain(self, path, *args, **kwargs)
            raise Stopped
        left[0] -= 1
        plain(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)


def test_backfill_may_stop_at_any_write(spark, scratch, monkeypatch):
    # Made-up events; the first run arrives after the others are in the log.
    late = [(1, "a", "2024-01-01"), (1, "b", "2024-05-05")]
    rest = [(2, "a", "2024-01-01"), (2, "b", "2024-05-05"), (3, "a", "2024-02-02"), (3, "b", None), (4, "b", "2024-05-06")]
    line = spark.createDataFrame([(1, "b", "2024-04-04", "2024-04-05", "u")], schemas.LEGACY_HISTORY)
    found = lambda out: sorted((r.run_id, r.drug_code, r.pm_update_date_old) for r in out.collect())
    wanted = found(backfill.monitor_backfill(_feed(spark, *late, *rest), None, line))
    assert (1, "a", None) in wanted and (2, "a", None) not in wanted
    for writes in range(6):
        log = f"{scratch}/log{writes}"
        backfill.backfill_to_log(spark, _feed(spark, *rest), None, line, log, runs_per_job=2)
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            _stop_after(patch, writes)
            backfill.backfill_to_log(spark, _feed(spark, *late, *rest), None, line, log, runs_per_job=1)
        assert found(backfill.backfill_to_log(spark, _feed(spark, *late, *rest), None, line, log)) == wanted


def test_old_rows_stay_until_the_new_ones_are_complete(spark, scratch, monkeypatch):
    change = spark.createDataFrame([("a", D(2024, 1, 1), D(2025, 1, 1), "u")], "drug_code string, pm_update_date date, detected_on date, dpd_url string")
    history_io.write_run(change, f"{scratch}/log", 5)
    for writes in range(2):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            _stop_after(patch, writes)
            history_io.write_run(change.withColumn("drug_code", F.lit("b")), f"{scratch}/log", 5)
        assert [r.drug_code for r in history_io.read_log(spark, f"{scratch}/log").collect()] == ["a"]
    history_io.write_run(change.withColumn("drug_code", F.lit("c")), f"{scratch}/log", 5)
    # Replaced rows, and those of the stopped writes, are gone for plain readers too.
    assert [r.drug_code for r in spark.read.parquet(f"{scratch}/log").collect()] == ["c"]
    history_io.write_run(change.limit(0), f"{scratch}/log", 5)
    assert history_io.read_log(spark, f"{scratch}/log").count() == 0 and 5 in history_io.committed_runs(spark, f"{scratch}/log")


def test_a_cycle_reads_one_state_and_the_runs_after_it(spark, scratch, monkeypatch):
    monkeypatch.setattr(history_io, "RUNS_SINCE_STATE", 2)
    log = f"{scratch}/log"
    line = spark.createDataFrame([(1, "a", "2020-01-01", None, "u"), (2, "z", "2020-02-02", "2021-01-01", "u")], schemas.LEGACY_HISTORY)
    dates = {run: f"2024-01-{run % 3 + 1:02d}" for run in range(1, 9)}
    feed = _feed(spark, *[(run, "a", day) for run, day in dates.items()])
    for run in dates:
        result = cycle.run_feed_cycle(feed, log, f"{scratch}/snap", run, legacy=line if run == 1 else None)
        assert [str(r.pm_update_date_old) for r in result.snapshot.collect()] == [dates.get(run - 1, "2020-01-01")]
    known = history_io.known_before(spark, log, 9)
    assert sorted((r.drug_code, str(r.pm_update_date_old)) for r in known.collect()) == [("a", dates[8]), ("z", "2020-02-02")]
    base, later = history_io._state_parts(spark, log, 9)
    assert base.run_id >= 6 and len(later) <= 2
    stored = {}
    for file in glob.glob(f"{log}/run_id=*/commit=*/*.parquet"):
        if int(file.split("run_id=")[1].split("/")[0]) <= base.run_id:
            with open(file, "rb+") as old:
                stored[file] = old.read()
                old.seek(0)
                old.truncate()
                old.write(b"unreadable")  # reading it would fail now
    for file in glob.glob(f"{log}/**/.*.crc", recursive=True):
        os.remove(file)
    assert history_io.known_before(spark, log, 9).count() == 2
    for file, content in stored.items():
        with open(file, "wb") as old:
            old.write(content)
    # When an older run is written again, state versions that cover it no longer hold.
    history_io.write_run(spark.createDataFrame([], schemas.HISTORY), log, 2)
    assert history_io._state_parts(spark, log, 9)[0] is None or history_io._state_parts(spark, log, 9)[0].run_id < 2


def test_a_stored_state_is_joined_without_a_shuffle(spark, scratch, monkeypatch):
    monkeypatch.setattr(history_io, "RUNS_SINCE_STATE", 1)
    log = f"{scratch}/it's a log"
    change = lambda code, day: spark.createDataFrame([(code, day)], "drug_code string, pm_update_date string").withColumn("pm_update_date", F.to_date("pm_update_date"))
    for run, (code, day) in enumerate([("a", "2020-01-01"), ("b", "2020-01-02"), ("c", "2020-01-03")], 1):
        history_io.write_run(change(code, day), log, run)
    history_io.known_and_newer(spark, log, 4)
    history_io.write_run(change("b", "2024-01-01"), log, 4)
    known, newer = history_io.known_and_newer(spark, log, 5)
    assert (known.count(), newer.count()) == (3, 1) and not spark.catalog.listTables()
    monkeypatch.setattr(history_io, "RUNS_SINCE_STATE", 0)  # the next version builds on the first one
    again = history_io.known_and_newer(spark, log, 5)
    assert again[1] is None and sorted(again[0].collect()) == sorted(history_io.known_before(spark, log, 5).collect())

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        feed = _feed(spark, (5, "a", "2020-01-01"), (5, "b", "2024-01-01"), (5, "d", "2024-01-01"))
        snapshot = cycle.feed_cycle(feed, known, 5, newer)
        plan = snapshot._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan
        # One shuffle for the events and one for the few newer runs.
        assert plan.count("Exchange hashpartitioning(drug_code") == 2
        rows = {r.drug_code: (str(r.pm_update_date_old), r.has_changed) for r in snapshot.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {"a": ("2020-01-01", 0), "b": ("2024-01-01", 0), "d": ("None", 1)}
