"""Replaying many runs: the complete change log from the feed and the request log.

A code's state before a run is its latest non-null observed date in earlier
runs, else its seed (the last known date of the history), because the state
moves exactly when a non-null date differs from it.  That makes every run's
snapshot one windowed pass over the observations, partitioned by code, with
no loop over runs.  The writer splits a run range into jobs and commits each job's
changes as run partitions of the native log, so a stopped backfill resumes after
its last completed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.operators.observe import all_observations, dedup_observations
from changewatch.operators.requests import observation_project, resolve_attempts
from changewatch.operators.state import (
    IMPORTED_RUN_ID,
    changes_of,
    last_known,
    legacy_history_import,
    replay,
)
from changewatch.session import shared_dir
from changewatch.sources import history as history_io

REPLAY_COLUMNS = ("drug_code", "dpd_url", "pm_update_date", "fetch_status", "checked_on",
                  "pm_update_date_old", "has_changed", "run_id")


def check_observations(fetches: DataFrame) -> DataFrame:
    """Every check of the request log as an observation."""
    return observation_project(resolve_attempts(fetches))


def monitor_replay(feed: DataFrame, legacy: DataFrame) -> DataFrame:
    """Snapshots of every feed run, seeded by the legacy history's last known dates."""
    obs = dedup_observations(feed)
    seed = last_known(legacy_history_import(legacy))
    return replay(obs, seed).select(*REPLAY_COLUMNS)


def backfill_observations(feed: DataFrame | None, fetches: DataFrame | None) -> DataFrame:
    """One observation per code per run over the feed and the request log."""
    checks = check_observations(fetches) if fetches is not None else None
    return all_observations(feed, checks)


def backfill_replay(feed: DataFrame | None, fetches: DataFrame | None,
                    legacy: DataFrame) -> DataFrame:
    """Flagged snapshots of every run of both sources, in run order."""
    obs = backfill_observations(feed, fetches)
    seed = last_known(legacy_history_import(legacy))
    return replay(obs, seed)


def monitor_backfill(feed: DataFrame | None, fetches: DataFrame | None,
                     legacy: DataFrame) -> DataFrame:
    """The complete change log of a replay of every run."""
    return changes_of(backfill_replay(feed, fetches, legacy))


def runs_to_replay(committed: dict[int, history_io.Commit], present: set[int],
                   first_run: int | None = None, last_run: int | None = None) -> list[int]:
    """The runs of ``present`` whose changes aren't in the log yet or may be outdated.

    A run's changes depend on all runs before it, so they are outdated when one
    of those was written later, or is to be written now.  Only new runs are
    limited to ``first_run`` to ``last_run``.
    """
    newest, pending = 0, []
    for run in sorted(present | set(committed)):
        if run in committed:
            again = pending or committed[run].seq < newest
            newest = max(newest, committed[run].seq)
        else:
            again = (first_run is None or run >= first_run) and (last_run is None or run <= last_run)
        if again and run != IMPORTED_RUN_ID:
            pending.append(run)
    return pending


def _in_range(df: DataFrame | None, lo: int | None, hi: int | None) -> DataFrame | None:
    if df is None:
        return None
    if lo is not None:
        df = df.where(F.col("run_id") >= lo)
    if hi is not None:
        df = df.where(F.col("run_id") <= hi)
    return df


def backfill_to_log(spark: SparkSession, feed: DataFrame | None, fetches: DataFrame | None,
                    legacy: DataFrame | None, log_path: str,
                    first_run: int | None = None, last_run: int | None = None,
                    runs_per_job: int | None = None) -> DataFrame:
    """Replay runs ``first_run..last_run`` into the native log at ``log_path``.

    The legacy lines are imported as run 0 if the log has none.  Completed runs
    are skipped, so a stopped backfill resumes after its last completed run; a
    half-written run is written again and keeps one copy.  Completed runs after a
    new one are replayed too, since their changes may depend on it, also when
    the backfill stops in between (``runs_to_replay``).  Each job reads only its
    range of runs (the range filter reaches the Parquet scans) and starts from the
    log's state before it, so a run range gives the same rows as one pass over
    all runs.  ``runs_per_job`` bounds the runs replayed by one Spark job.
    Returns the log's changes (runs >= 1) as stored.
    """
    shared_dir(spark)
    if legacy is not None and IMPORTED_RUN_ID not in history_io.committed_runs(spark, log_path):
        history_io.write_imported(legacy_history_import(legacy), log_path)
    # Every check and event gives an observation, so the runs to replay are the
    # runs present in the logs.  The number of runs does not grow with the
    # data: the run ids come to the driver to cut the range into jobs.
    present: set[int] = set()
    for df in (feed, fetches):
        if df is not None:
            present |= {r.run_id for r in df.select("run_id").distinct().collect() if r.run_id is not None}
    pending = runs_to_replay(history_io.committed_runs(spark, log_path), present, first_run, last_run)
    step = runs_per_job or max(len(pending), 1)
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        lo, hi = chunk[0], chunk[-1]
        wanted = F.col("run_id").isin(chunk)
        part = backfill_observations(*[None if df is None else _in_range(df, lo, hi).where(wanted)
                                       for df in (feed, fetches)])
        changes = changes_of(replay(part, history_io.known_before(spark, log_path, lo)))
        history_io.write_runs(changes, log_path, chunk)
    return history_io.read_log(spark, log_path, from_run=1)
