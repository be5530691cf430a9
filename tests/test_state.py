"""Last-known state, replay and backfill on hand-made and stored rows."""

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changewatch.operators.observe import dedup_observations
from changewatch.operators.state import changes_of, last_known, legacy_history_import, replay
from changewatch.plans import backfill
from changewatch.schemas import CHECK_FEED, LEGACY_HISTORY

A, B = "2024-01-01", "2024-06-01"


def _history(spark, lines):
    rows = [(i + 1, "c", pm, det, "u") for i, (pm, det) in enumerate(lines)]
    return legacy_history_import(spark.createDataFrame(rows, LEGACY_HISTORY))


def _feed(spark, runs):
    """``runs``: one list of date texts per run (several = several checks)."""
    rows, eid = [], 0
    for run, dates in enumerate(runs, start=1):
        for d in dates:
            eid += 1
            status = "OK" if d else "HTTP_404"
            rows.append((eid, run, "c", "u", d, status, dt.date(2025, 1, run), None))
    return spark.createDataFrame(rows, CHECK_FEED)


def _flags(spark, history_lines, runs):
    seed = last_known(_history(spark, history_lines))
    out = replay(dedup_observations(_feed(spark, runs)), seed).orderBy("run_id").collect()
    return [r.has_changed for r in out]


@pytest.mark.parametrize("history,runs,flags", [
    ([], [[A], [A]], [1, 0]),
    ([], [[None]], [0]),
    ([(A, "2023-01-01")], [[None], [A]], [0, 0]),
    ([(A, "2023-01-01")], [[B], [A]], [1, 1]),
    ([(B, "2023-01-01"), (A, "2023-02-01")], [[A]], [0]),
    ([(A, "2023-01-01"), (None, "2023-02-01")], [[A]], [1]),
    # The undated line is the last known date, but once B is detected the
    # state is B: a change becomes the state of later runs.
    ([(A, None), (B, "2023-02-01")], [[B], [B]], [1, 0]),
    ([(A, "2023-01-01"), (B, "2023-01-01")], [[B]], [0]),
    ([(A, "2023-01-01")], [[B, None]], [0]),
])
def test_state_hand_cases(spark, history, runs, flags):
    assert _flags(spark, history, runs) == flags


def _fold(observations, seed):
    """Run-by-run fold: apply one cycle per run in order, keeping state."""
    by_run = defaultdict(list)
    for o in observations:
        by_run[o["run_id"]].append(o)
    state = dict(seed)
    out = {}
    for run in sorted(by_run):
        for o in by_run[run]:
            old = state.get(o["drug_code"])
            new = o["pm_update_date"]
            flag = int(new is not None and new != old)
            out[(o["drug_code"], run)] = (old, flag)
            if flag:
                state[o["drug_code"]] = new
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_replay_equals_run_by_run_fold(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    feed = spark.read.parquet(f"{folder}/check_feed.parquet")
    legacy = spark.read.parquet(f"{folder}/monograph_history.parquet")
    obs = [r.asDict() for r in dedup_observations(feed).collect()]
    seed = {r.drug_code: r.pm_update_date_old
            for r in last_known(legacy_history_import(legacy)).collect()}
    expected = _fold(obs, seed)
    got = {(r.drug_code, r.run_id): (r.pm_update_date_old, r.has_changed)
           for r in backfill.monitor_replay(feed, legacy).collect()}
    assert got == expected


def test_replay_does_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    feed = spark.read.parquet(f"{folder}/check_feed.parquet")
    legacy = spark.read.parquet(f"{folder}/monograph_history.parquet")
    a = backfill.monitor_replay(feed, legacy).collect()
    b = backfill.monitor_replay(feed.repartition(13, "event_id"), legacy.repartition(3)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_repeat_run_finds_no_changes(spark, data_dir):
    """Appending a run's changes and running it again flags nothing."""
    folder = f"{data_dir}/sf0.01"
    feed = spark.read.parquet(f"{folder}/check_feed.parquet")
    legacy = legacy_history_import(spark.read.parquet(f"{folder}/monograph_history.parquet"))
    obs = dedup_observations(feed.where(F.col("run_id") == feed.select(F.max("run_id")).scalar()))
    first = replay(obs, last_known(legacy))
    hist = legacy.unionByName(
        changes_of(first).select("drug_code", "pm_update_date", "detected_on", "dpd_url",
                                 F.col("run_id").cast("bigint")), allowMissingColumns=True)
    again = replay(obs, last_known(hist))
    assert again.where("has_changed = 1").count() == 0
    assert first.where("has_changed = 1").count() > 0


_DAYS = [None, "2024-01-01", "2024-02-01", "2024-03-01"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 6), st.sampled_from(_DAYS)),
                min_size=1, max_size=25),
       st.dictionaries(st.sampled_from(["a", "b", "c"]), st.sampled_from(_DAYS), max_size=3))
def test_replay_equals_fold_on_random_runs(spark, events, seed_dates):
    rows = [(i + 1, run, code, "u", day, "OK" if day else "NOT_FOUND", dt.date(2025, 1, run), None)
            for i, (code, run, day) in enumerate(events)]
    feed = spark.createDataFrame(rows, CHECK_FEED)
    legacy = spark.createDataFrame(
        [(i + 1, code, day, "2023-01-01", "u") for i, (code, day) in enumerate(sorted(seed_dates.items()))],
        LEGACY_HISTORY)
    obs = [r.asDict() for r in dedup_observations(feed).collect()]
    seed = {r.drug_code: r.pm_update_date_old
            for r in last_known(legacy_history_import(legacy)).collect()}
    got = {(r.drug_code, r.run_id): (r.pm_update_date_old, r.has_changed)
           for r in backfill.monitor_replay(feed, legacy).collect()}
    assert got == _fold(obs, seed)
