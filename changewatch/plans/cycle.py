"""One detection cycle: observations of a run against the last known dates.

The cycle is one lazy plan: the observations and the last-known state are
each reduced to one row per code and meet in a single equi-join on the code.
Writing happens at the edges: the snapshot folder is replaced, and the run's
changed rows go into the run's own partition of the native history log, so a
rerun of the same run leaves one copy.  The last known dates come from a stored
state and the few runs after it, not from the whole log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch import schemas
from changewatch.functions import build_url, is_error_status
from changewatch.operators.observe import feed_observations, reduce_observations
from changewatch.operators.requests import observation_project, resolve_attempts
from changewatch.operators.state import (
    attach_last_known,
    changed_rows,
    flag_changes,
    legacy_history_import,
)
from changewatch.operators.watch import watchlist_ingest
from changewatch.sources import history as history_io
from changewatch.sources import snapshot as snapshot_io
from changewatch.sources.tables import replace_partition


def latest_run(df: DataFrame) -> Column:
    """The greatest ``run_id`` of ``df`` as a scalar subquery column."""
    return df.select(F.max("run_id")).scalar()


def snapshot_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.SNAPSHOT_COLUMNS)


def feed_cycle(feed: DataFrame, known: DataFrame, run: Column | int | None = None,
               newer: DataFrame | None = None) -> DataFrame:
    """Snapshot of one feed run (default: the greatest ``run_id``).

    The run filter is applied to the scan, then the run's events are reduced
    to one observation per code and joined to ``known`` (``last_known``).
    """
    r = latest_run(feed) if run is None else (F.lit(run) if isinstance(run, int) else run)
    obs = reduce_observations(feed_observations(feed.where(F.col("run_id") == r)), "event_id", keys=("drug_code",))
    return snapshot_columns(flag_changes(attach_last_known(obs, known, newer)))


def run_checks(fetches: DataFrame, run: Column) -> DataFrame:
    """Observations of one run of the request log, one per code (ties to the
    smallest ``check_id``)."""
    checks = observation_project(resolve_attempts(fetches.where(F.col("run_id") == run)))
    return reduce_observations(checks, "check_id", keys=("drug_code",))


def fetch_log_cycle(watchlist: DataFrame, fetches: DataFrame, runs: DataFrame,
                    known: DataFrame, run: Column | int | None = None,
                    newer: DataFrame | None = None) -> DataFrame:
    """Snapshot of one run of the request log over the watched codes.

    Every distinct watched code gets a row; a code without a check in the run
    is ``FAILED`` with the run's URL template filled in.  Checks of codes not
    on the watchlist are not reported.  ``checked_on`` is the run's date.
    """
    r = latest_run(fetches) if run is None else (F.lit(run) if isinstance(run, int) else run)
    return watched_snapshot(watchlist, run_checks(fetches, r), runs, known, r, newer)


def watched_snapshot(watchlist: DataFrame, obs: DataFrame, runs: DataFrame, known: DataFrame,
                     run: Column, newer: DataFrame | None = None) -> DataFrame:
    """The snapshot of ``run`` over the watched codes, from its observations, one per code."""
    this_run = runs.where(F.col("run_id") == run)
    run_date = this_run.select(F.max("run_date")).scalar()
    template = this_run.select(F.max("url_template")).scalar()
    watched = watchlist_ingest(watchlist).select("drug_code")
    snap = watched.join(obs, "drug_code", "left").select(
        "drug_code",
        F.coalesce(F.col("dpd_url"), build_url(F.col("drug_code"), template)).alias("dpd_url"),
        "pm_update_date",
        F.coalesce(F.col("fetch_status"), F.lit("FAILED")).alias("fetch_status"),
        run_date.alias("checked_on"),
    )
    return snapshot_columns(flag_changes(attach_last_known(snap, known, newer)))


def run_summary(snapshot: DataFrame) -> DataFrame:
    """Exactly one row: codes tested, dates found, changes; zeros when empty."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("codes_tested"),
        F.count("pm_update_date").alias("dates_found"),
        F.count_if(F.col("has_changed") == 1).alias("changes"),
    )


def error_rows(snapshot: DataFrame) -> DataFrame:
    """Codes whose status contains ``ERR`` or ``FAILED`` (case-sensitive)."""
    return snapshot.where(is_error_status("fetch_status")).select("drug_code", "fetch_status")


def alert_rows(snapshot: DataFrame) -> DataFrame:
    """Changed products with their PM date and link, as alerting consumes them."""
    return snapshot.where(F.col("has_changed") == 1).select("drug_code", "pm_update_date", "dpd_url")


@dataclass
class CycleResult:
    """What one cycle wrote, read back from storage."""

    run_id: int
    snapshot: DataFrame
    changes: DataFrame
    summary: DataFrame
    errors: DataFrame


def write_run_report(df: DataFrame, path: str, run_id: int) -> DataFrame:
    """Replace this run's partition of a report table and read it back."""
    replace_partition(df, path, "run_id", run_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/run_id={run_id}")


def _run_cycle(spark, snapshot_of, log_path: str, snapshot_path: str, run_id: int,
               legacy: DataFrame | None, report_path: str | None = None) -> CycleResult:
    if legacy is not None:
        history_io.write_imported(legacy_history_import(legacy), log_path)
    known, newer = history_io.known_and_newer(spark, log_path, run_id)
    snapshot_io.snapshot_sink(snapshot_of(known, newer), snapshot_path)
    # The changes are derived from the written snapshot, never from a plan that
    # reads the partition being replaced.
    written = snapshot_io.snapshot_scan(spark, snapshot_path)
    history_io.write_run(changed_rows(written), log_path, run_id)
    changes = history_io.read_log(spark, log_path, from_run=run_id, before_run=run_id + 1)
    summary, errors = run_summary(written), error_rows(written)
    if report_path is not None:
        summary = write_run_report(summary, f"{report_path}/summary", run_id)
        errors = write_run_report(errors, f"{report_path}/errors", run_id)
    return CycleResult(run_id, written, changes, summary, errors)


def run_fetch_log_cycle(watchlist: DataFrame, fetches: DataFrame, runs: DataFrame,
                        log_path: str, snapshot_path: str, run_id: int,
                        legacy: DataFrame | None = None,
                        report_path: str | None = None) -> CycleResult:
    """Run one complete cycle for run ``run_id`` of the request log and write its outputs.

    ``legacy`` (text history lines), when given, is imported as run 0 of the
    native log first (replacing that partition).  The state is read from the
    log's runs before ``run_id`` only: a code's latest change, else the last
    known date of its imported lines.  The snapshot folder is replaced, and
    the run's changes replace partition ``run_id``.  Rerunning the same run
    therefore gives the same snapshot and one copy of its rows.  With
    ``report_path``, the run's summary and error list replace the run's
    partitions of ``<report_path>/summary`` and ``<report_path>/errors``.
    """
    return _run_cycle(fetches.sparkSession,
                      lambda known, newer: fetch_log_cycle(watchlist, fetches, runs, known, run_id, newer),
                      log_path, snapshot_path, run_id, legacy, report_path)


def run_feed_cycle(feed: DataFrame, log_path: str, snapshot_path: str, run_id: int,
                   legacy: DataFrame | None = None, report_path: str | None = None) -> CycleResult:
    """Run one complete cycle for run ``run_id`` of the check feed, as above."""
    return _run_cycle(feed.sparkSession, lambda known, newer: feed_cycle(feed, known, run_id, newer),
                      log_path, snapshot_path, run_id, legacy, report_path)


def run_csv_cycle(watchlist: DataFrame, obs: DataFrame, runs: DataFrame, history_path: str,
                  snapshot_path: str, run_id: int) -> DataFrame:
    """Run ``run_id`` with a history CSV folder as the only state; returns the snapshot as written.

    ``obs`` holds the run's observations, one per code.  The last known dates
    come from the lines before the run, and its changes are added behind them
    in the order of their codes.  A code whose latest line has no detection day
    keeps that line as its state, so it may be reported again in every run.
    """
    spark = obs.sparkSession
    known = history_io.last_known_in_csv(spark, history_path, before_run=run_id)
    snapshot_io.snapshot_sink(watched_snapshot(watchlist, obs, runs, known, F.lit(run_id)), snapshot_path)
    written = snapshot_io.snapshot_scan(spark, snapshot_path)
    history_io.write_csv_run(changed_rows(written), history_path, run_id)
    return written
