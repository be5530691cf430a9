"""Streams over files that arrive in batches, with a stop and a restart."""

import glob
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changewatch import schemas
from changewatch.plans import backfill
from changewatch.streaming import monitor


def _split(table, order, parts, out_dir, start, stop):
    """Write rows ``order``-sorted into ``parts`` files; keep files start..stop-1."""
    t = table.sort_by([(order, "ascending")])
    n = t.num_rows
    os.makedirs(out_dir, exist_ok=True)
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = f"{out_dir}/part-{i:04d}.parquet"
        pq.write_table(t.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _rows(df):
    return sorted(map(repr, df.select(*schemas.CHANGE.fieldNames()).collect()))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_stream_restart_equals_replay(spark, data_dir, scratch, sf):
    folder = f"{data_dir}/{sf}"
    feed = pq.read_table(f"{folder}/check_feed.parquet")
    legacy = spark.read.parquet(f"{folder}/monograph_history.parquet")
    src, seed, out, ck = (f"{scratch}/{n}" for n in ("src", "seed", "out", "ck"))
    monitor.write_seed(legacy, seed)
    # arrival order: late events come after later runs' events
    _split(feed, "received_at", 6, src, 0, 3)
    for q in monitor.start_feed_stream(spark, src, seed, out, ck, max_files_per_trigger=1):
        q.awaitTermination()
    _split(feed, "received_at", 6, src, 3, 6)
    for q in monitor.start_feed_stream(spark, src, seed, out, ck, max_files_per_trigger=2):
        q.awaitTermination()
    got = _rows(monitor.resolve_change_log(spark, out))
    replay = backfill.monitor_replay(spark.read.parquet(f"{folder}/check_feed.parquet"), legacy)
    want = _rows(replay.where("has_changed = 1").withColumnRenamed("checked_on", "detected_on"))
    assert got == want


def test_request_stream_restart_equals_replay(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    fetches = pq.read_table(f"{folder}/page_fetches.parquet")
    legacy = spark.read.parquet(f"{folder}/monograph_history.parquet")
    src, seed, store, out = (f"{scratch}/{n}" for n in ("src", "seed", "store", "out"))
    monitor.write_seed(legacy, seed)
    # request order, cut so that checks straddle files
    _split(fetches, "fetch_id", 5, src, 0, 2)
    for _ in range(2):
        monitor.start_request_store(spark, src, store, f"{scratch}/ck1", 1).awaitTermination()
        monitor.start_changes(spark, f"{store}/reduced", seed, out, f"{scratch}/ck2").awaitTermination()
        _split(fetches, "fetch_id", 5, src, 2, 5)
    got = _rows(monitor.resolve_change_log(spark, out))
    pf = spark.read.parquet(f"{folder}/page_fetches.parquet")
    want = _rows(backfill.monitor_backfill(None, pf, legacy))
    assert got == want
    assert len(got) > 0


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(1, 400), min_size=1, max_size=6, unique=True), st.integers(1, 3))
def test_request_stream_any_batching(spark, data_dir, cuts, per_trigger):
    import tempfile

    folder = f"{data_dir}/sf0.001"
    fetches = pq.read_table(f"{folder}/page_fetches.parquet").sort_by([("fetch_id", "ascending")])
    legacy = spark.read.parquet(f"{folder}/monograph_history.parquet")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{base}/src"
    os.makedirs(src)
    bounds = [0] + sorted(c for c in cuts if c < fetches.num_rows) + [fetches.num_rows]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        path = f"{src}/part-{i:04d}.parquet"
        pq.write_table(fetches.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    monitor.write_seed(legacy, f"{base}/seed")
    monitor.start_request_store(spark, src, f"{base}/store", f"{base}/ck1", per_trigger).awaitTermination()
    monitor.start_changes(spark, f"{base}/store/reduced", f"{base}/seed", f"{base}/out",
                          f"{base}/ck2").awaitTermination()
    got = _rows(monitor.resolve_change_log(spark, f"{base}/out"))
    want = _rows(backfill.monitor_backfill(None, spark.read.parquet(f"{folder}/page_fetches.parquet"),
                                           legacy))
    assert got == want


def _read_stream(spark, scratch, per_trigger=1):
    monitor.start_request_store(spark, f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck1", per_trigger).awaitTermination()
    monitor.start_changes(spark, f"{scratch}/store/reduced", f"{scratch}/seed", f"{scratch}/out", f"{scratch}/ck2").awaitTermination()
    return _rows(monitor.resolve_change_log(spark, f"{scratch}/out"))


def test_requests_in_any_order_give_the_batch_result(spark, data_dir, scratch):
    # Real rows of the log in a made-up order: some checks get their last request first.
    folder = f"{data_dir}/odd"
    fetches = pq.read_table(f"{folder}/page_fetches.parquet")
    order = np.random.default_rng(1).permutation(fetches.num_rows)
    os.makedirs(f"{scratch}/src")
    legacy = spark.read.parquet(f"{folder}/monograph_history.parquet")
    monitor.write_seed(legacy, f"{scratch}/seed")
    for half in np.array_split(order, 2):
        for i, part in enumerate(np.array_split(half, 3)):
            pq.write_table(fetches.take(part), f"{scratch}/src/part-{half[0]}-{i}.parquet")
        got = _read_stream(spark, scratch, per_trigger=2)
    assert got == _rows(backfill.monitor_backfill(None, spark.read.parquet(f"{folder}/page_fetches.parquet"), legacy))


def test_a_late_copy_reads_only_its_own_run(spark, data_dir, scratch):
    fetches = pq.read_table(f"{data_dir}/sf0.001/page_fetches.parquet")
    os.makedirs(f"{scratch}/src")
    pq.write_table(fetches, f"{scratch}/src/part-0.parquet")
    monitor.write_seed(spark.read.parquet(f"{data_dir}/sf0.001/monograph_history.parquet"), f"{scratch}/seed")
    before = _read_stream(spark, scratch)
    runs = fetches["run_id"].to_numpy()
    for file in glob.glob(f"{scratch}/store/requests/run_id=*/*/.*.crc"):
        os.remove(file)
    for file in glob.glob(f"{scratch}/store/requests/run_id=*/*/*.parquet"):
        if int(file.split("run_id=")[1].split("/")[0]) not in (runs.min(), runs.max()):
            with open(file, "wb") as other:  # reading it would fail now
                other.write(b"unreadable")
    pq.write_table(fetches.filter((runs == runs.min()) | (runs == runs.max())), f"{scratch}/src/part-1.parquet")
    assert _read_stream(spark, scratch) == before
