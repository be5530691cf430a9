"""Named jobs over a folder of the monitor's tables.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from
``folder`` (``watchlist``, ``monitor_runs``, ``monograph_history``,
``check_feed``, ``page_fetches``) and returns a DataFrame.  Jobs that write
(snapshot, history log, exports) write below the session's shared
checkpoint folder, in a new sub-folder per call, and return what they wrote
as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch import schemas
from changewatch.functions import (
    build_url,
    coerce_date,
    detect_no_monograph,
    extract_fallback_date,
    normalize_code,
)
from changewatch.functions.pages import with_pm_date
from changewatch.operators import audit, report, validate, watch
from changewatch.operators.observe import dedup_observations as _dedup_observations
from changewatch.operators.observe import feed_dedup as _feed_dedup
from changewatch.operators.observe import reduce_observations
from changewatch.operators.reduce import with_position
from changewatch.operators.requests import (
    check_retry_cost as _check_retry_cost,
    fetch_log_dedup as _fetch_log_dedup,
    observation_project as _observation_project,
    resolve_attempts as _resolve_attempts,
)
from changewatch.operators.state import (
    changed_rows as _changed_rows,
    fill_detection_days,
    history_append as _history_append,
    history_bad_rows as _history_bad_rows,
    last_known as _last_known,
    legacy_history_import as _legacy_history_import,
    state_as_of_date as _state_as_of_date,
    without_repeats,
)
from changewatch.operators.review import alert_verdicts as _alert_verdicts
from changewatch.operators.review import site_outages as _site_outages
from changewatch.operators.watch import alerts_by_file
from changewatch.plans import backfill, cycle, resume, review
from changewatch.session import job_dir
from changewatch.sources import history as history_io
from changewatch.sources import snapshot as snapshot_io
from changewatch.sources.tables import read_table, table_path, write_by_run
from changewatch.sources.tables_io import upsert_state_table, write_quarantine
from changewatch.sources.workbooks import read_stored_workbooks

# The audit day of ``state_as_of_date``.
AUDIT_DAY = dt.date(2025, 1, 1)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _legacy_typed(spark, folder):
    return _legacy_history_import(_t(spark, folder, "monograph_history"))


def _known(spark, folder):
    return _last_known(_legacy_typed(spark, folder))


# ---------------------------------------------------------------- watchlist

def watchlist_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Watch-sheet rows as stored; fails without a ``Drug_code`` column."""
    return watch.watchlist_scan(_t(spark, folder, "watchlist"))


def normalize_code_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each watchlist cell with leading and trailing white space removed."""
    return watch.normalized_codes(_t(spark, folder, "watchlist"))


def distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable watched codes, before any page is requested."""
    return watch.distinct_codes(_t(spark, folder, "watchlist"))


def watchlist_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct watched codes with row, file and first-row counts; rows without
    a usable code go to a quarantine table."""
    wl = _t(spark, folder, "watchlist")
    write_quarantine(watch.watchlist_rejects(wl), f"{job_dir(spark, 'watchlist_ingest')}/rejects")
    return watch.watchlist_ingest(wl)


def watchlist_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist rows without a usable code."""
    return watch.watchlist_rejects(_t(spark, folder, "watchlist"))


def build_url_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each watched code's page URL from the latest run's template."""
    runs = _t(spark, folder, "monitor_runs")
    latest = runs.select(F.max("run_id")).scalar()
    template = runs.where(F.col("run_id") == latest).select(F.max("url_template")).scalar()
    codes = watch.watchlist_ingest(_t(spark, folder, "watchlist")).select("drug_code")
    return codes.select("drug_code", build_url(F.col("drug_code"), template).alias("dpd_url"))


# ---------------------------------------------------------------- pages and requests

def _pages(spark, folder):
    pf = _t(spark, folder, "page_fetches")
    return pf.where((F.col("http_status") == 200) & F.col("body").isNotNull())


def extract_pm_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """PM date text and deciding rule of every stored page."""
    out = with_pm_date(_pages(spark, folder).select("fetch_id", "body"), "body")
    return out.select("fetch_id", "pm_date_text", "rule").dropDuplicates(["fetch_id"])


def detect_no_monograph_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored page carries the no-monograph notice."""
    return _pages(spark, folder).select(
        "fetch_id", detect_no_monograph("body").alias("has_notice")).dropDuplicates(["fetch_id"])


def extract_fallback_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """First date-shaped text of every stored page."""
    return _pages(spark, folder).select(
        "fetch_id", extract_fallback_date("body").alias("fallback_text")).dropDuplicates(["fetch_id"])


def fetch_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged request once."""
    return _fetch_log_dedup(_t(spark, folder, "page_fetches"))


def resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """The deciding request of every check, with its status and date text."""
    r = _resolve_attempts(_t(spark, folder, "page_fetches"))
    return r.select("check_id", "drug_code", "run_id", "checked_on", "fetch_status",
                    "deciding_attempt", "date_text")


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status form of every check."""
    return _resolve_attempts(_t(spark, folder, "page_fetches")).select("check_id", "fetch_status")


def observation_project(spark: SparkSession, folder: str) -> DataFrame:
    """The observation record of every check, failures included."""
    return _observation_project(_resolve_attempts(_t(spark, folder, "page_fetches")))


def check_retry_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, retries and back-off seconds of every check."""
    return _check_retry_cost(_t(spark, folder, "page_fetches"))


def attempt_log_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Checks whose requests break the request log's rules, written to a
    quarantine table and read back."""
    bad = validate.attempt_log_violations(_t(spark, folder, "page_fetches"))
    return write_quarantine(bad, f"{job_dir(spark, 'attempt_log_violations')}/quarantine")


def status_counts_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Checks per run and status over the request log."""
    return audit.status_counts_fetch_log(_resolve_attempts(_t(spark, folder, "page_fetches")))


def extraction_rule_mix_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how checks were decided by extraction rule."""
    return audit.extraction_rule_mix(_resolve_attempts(_t(spark, folder, "page_fetches")))


# ---------------------------------------------------------------- feed

def feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed event once."""
    return _feed_dedup(_t(spark, folder, "check_feed"))


def dedup_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One feed observation per code per run."""
    return _dedup_observations(_t(spark, folder, "check_feed"))


def feed_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events with an unknown status or a date that does not fit it, written
    to a quarantine table and read back; they still count as observations."""
    bad = validate.feed_bad_events(_t(spark, folder, "check_feed"))
    return write_quarantine(bad, f"{job_dir(spark, 'feed_bad_events')}/quarantine")


def status_counts_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events per run and status."""
    return audit.status_counts_per_run(_t(spark, folder, "check_feed"))


def late_feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events received after the next run had started."""
    return audit.late_feed_events(_t(spark, folder, "check_feed"), _t(spark, folder, "monitor_runs"))


# ---------------------------------------------------------------- history

def coerce_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy history's date texts as dates."""
    h = _t(spark, folder, "monograph_history")
    return h.select("line_no", coerce_date("pm_update_date").alias("pm_update_date"),
                    coerce_date("detected_on").alias("detected_on"))


def history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The history log typed, or an empty typed table on a first run."""
    return history_io.history_scan(spark, table_path(folder, "monograph_history"))


def history_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy history lines whose dates do not parse."""
    return _history_bad_rows(_t(spark, folder, "monograph_history"))


def last_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's date on its most recently detected history line."""
    return _known(spark, folder).select("drug_code", "pm_update_date_old", "line_no")


def state_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's last known date as of the audit day."""
    return _state_as_of_date(_legacy_typed(spark, folder), AUDIT_DAY)


def repeated_history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """PM dates recorded on several legacy lines of one code."""
    return audit.repeated_history_lines(_legacy_typed(spark, folder))


def unwatched_history_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with history that are no longer watched."""
    return audit.unwatched_history_codes(_legacy_typed(spark, folder), _t(spark, folder, "watchlist"))


def legacy_history_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the legacy history as run 0 of a new native log and read it back.

    Unreadable lines also go to a quarantine table beside the log.
    """
    base = job_dir(spark, "legacy_history_import")
    legacy = _t(spark, folder, "monograph_history")
    typed = _legacy_history_import(legacy)
    history_io.write_imported(typed, f"{base}/history")
    _history_bad_rows(legacy).write.mode("overwrite").parquet(f"{base}/history_quarantine")
    log = history_io.read_log(spark, f"{base}/history", before_run=1)
    return log.select("line_no", "drug_code", "pm_update_date", "detected_on", "dpd_url", "run_id")


# ---------------------------------------------------------------- latest run of the request log

def _latest_snapshot(spark, folder):
    return cycle.fetch_log_cycle(_t(spark, folder, "watchlist"), _t(spark, folder, "page_fetches"),
                                 _t(spark, folder, "monitor_runs"), _known(spark, folder))


def monitor_run_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One complete cycle for the latest run of the request log.

    Writes the snapshot CSV, the run's history partition and the run's
    summary and error list below a new job folder and returns the snapshot as
    written.
    """
    fetches = _t(spark, folder, "page_fetches")
    run_id = fetches.agg(F.max("run_id")).first()[0]
    base = job_dir(spark, "monitor_run_latest")
    result = cycle.run_fetch_log_cycle(
        _t(spark, folder, "watchlist"), fetches, _t(spark, folder, "monitor_runs"),
        f"{base}/history", f"{base}/snapshot", run_id,
        legacy=_t(spark, folder, "monograph_history"), report_path=f"{base}/report")
    return result.snapshot


def attach_last_known(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's observations with each code's last known date."""
    fetches = _t(spark, folder, "page_fetches")
    obs = cycle.run_checks(fetches, cycle.latest_run(fetches))
    return obs.join(_known(spark, folder).select("drug_code", "pm_update_date_old"),
                    "drug_code", "left").select(
        "drug_code", "pm_update_date", "fetch_status", "pm_update_date_old")


def change_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's change flags."""
    return _latest_snapshot(spark, folder).select(
        "drug_code", "pm_update_date", "pm_update_date_old", "has_changed")


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's changes as history rows."""
    return _changed_rows(_latest_snapshot(spark, folder))


def history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Imported history plus the latest run's changes, as a bag union."""
    fetches = _t(spark, folder, "page_fetches")
    run = cycle.latest_run(fetches)
    old = _legacy_typed(spark, folder).select(
        "drug_code", "pm_update_date", "detected_on", "dpd_url", "run_id")
    new = _changed_rows(_latest_snapshot(spark, folder)).withColumn("run_id", run)
    return _history_append(old, new)


def history_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest run's changes as its partition of a native log and read the log back."""
    fetches = _t(spark, folder, "page_fetches")
    run_id = fetches.agg(F.max("run_id")).first()[0]
    base = job_dir(spark, "history_sink")
    log_path = f"{base}/history"
    history_io.write_imported(_legacy_typed(spark, folder), log_path)
    known, newer = history_io.known_and_newer(spark, log_path, run_id)
    snap = cycle.fetch_log_cycle(_t(spark, folder, "watchlist"), fetches,
                                 _t(spark, folder, "monitor_runs"), known, run_id, newer)
    snapshot_io.snapshot_sink(snap, f"{base}/snapshot")
    written = snapshot_io.snapshot_scan(spark, f"{base}/snapshot")
    history_io.write_run(_changed_rows(written), log_path, run_id)
    return history_io.read_log(spark, log_path).select(
        "drug_code", "pm_update_date", "detected_on", "dpd_url", "run_id")


def snapshot_order(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the latest snapshot's codes in text order."""
    snap = _latest_snapshot(spark, folder).select("drug_code")
    return with_position(snap, ["drug_code"]).select("pos", "drug_code")


def error_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's codes whose check ended in an error or failure."""
    return cycle.error_rows(_latest_snapshot(spark, folder))


def alert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's changed products with date and link."""
    return cycle.alert_rows(_latest_snapshot(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Codes tested, dates found and changes of the latest run."""
    return cycle.run_summary(_latest_snapshot(spark, folder))


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One HTML digest of the latest run's changes; none when nothing changed."""
    snap = _latest_snapshot(spark, folder).where(F.col("has_changed") == 1)
    return report.alert_digest(snap, ["checked_on"])


def snapshot_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest snapshot and read the folder back."""
    path = f"{job_dir(spark, 'snapshot_sink')}/snapshot"
    snapshot_io.snapshot_sink(_latest_snapshot(spark, folder), path)
    return snapshot_io.snapshot_scan(spark, path)


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the written latest snapshot back as typed rows."""
    path = f"{job_dir(spark, 'snapshot_scan')}/snapshot"
    snapshot_io.snapshot_sink(_latest_snapshot(spark, folder), path)
    return snapshot_io.snapshot_scan(spark, path)


def snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest snapshot ordered by code and read it back."""
    path = f"{job_dir(spark, 'snapshot_publish')}/snapshot"
    return snapshot_io.snapshot_publish(_latest_snapshot(spark, folder), path)


# ---------------------------------------------------------------- latest run of the feed

def monitor_run(spark: SparkSession, folder: str) -> DataFrame:
    """One detection cycle over the feed's latest run against the legacy history.

    Writes the snapshot and the run's history partition below a new job folder
    and returns the snapshot as written.
    """
    feed = _t(spark, folder, "check_feed")
    run_id = feed.agg(F.max("run_id")).first()[0]
    base = job_dir(spark, "monitor_run")
    result = cycle.run_feed_cycle(feed, f"{base}/history", f"{base}/snapshot", run_id,
                                  legacy=_t(spark, folder, "monograph_history"),
                                  report_path=f"{base}/report")
    return result.snapshot


# ---------------------------------------------------------------- replay and backfill

def monitor_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of every feed run, one run after another."""
    return backfill.monitor_replay(_t(spark, folder, "check_feed"),
                                   _t(spark, folder, "monograph_history"))


def _sources(spark, folder):
    return (_t(spark, folder, "check_feed"), _t(spark, folder, "page_fetches"),
            _t(spark, folder, "monograph_history"))


def _backfill_changes(spark, folder) -> DataFrame:
    return backfill.monitor_backfill(*_sources(spark, folder))


def monitor_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every run into a new native log and return the changes written."""
    feed, fetches, legacy = _sources(spark, folder)
    log_path = f"{job_dir(spark, 'monitor_backfill')}/history"
    written = backfill.backfill_to_log(spark, feed, fetches, legacy, log_path)
    return written.select(*schemas.CHANGE.fieldNames())


def first_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Changes with no earlier state."""
    return _backfill_changes(spark, folder).where(F.col("pm_update_date_old").isNull())


def backward_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes to an earlier PM date."""
    c = _backfill_changes(spark, folder)
    return c.where(F.col("pm_update_date_old").isNotNull()
                   & (F.col("pm_update_date") < F.col("pm_update_date_old")))


def fallback_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes raised by a last-resort date."""
    return _backfill_changes(spark, folder).where(F.col("fetch_status") == "OK_FALLBACK")


def change_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: first sightings, forward and backward moves."""
    return report.change_kind_counts(_backfill_changes(spark, folder))


def alert_digest_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One HTML digest per backfilled run with changes, written to a table."""
    changes = _backfill_changes(spark, folder).withColumnRenamed("detected_on", "checked_on")
    digests = report.alert_digest(changes, ["run_id", "checked_on"])
    path = f"{job_dir(spark, 'alert_digest_all_runs')}/digests"
    digests.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_summary_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The three counts for every backfilled run."""
    return report.run_health(backfill.backfill_replay(*_sources(spark, folder)))


def current_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current-state row per product after merging every run's changes.

    The state table starts from the legacy history's last known dates and the
    backfill's changes are merged into it (the greatest run wins per code);
    the stored table is returned.
    """
    known = _known(spark, folder).select(
        "drug_code", F.col("pm_update_date_old").alias("pm_update_date"),
        F.lit(None).cast("bigint").alias("last_run_id"), "detected_on")
    changes = _backfill_changes(spark, folder).select(
        "drug_code", "pm_update_date", F.col("run_id").alias("last_run_id"), "detected_on")
    path = f"{job_dir(spark, 'current_state_upsert')}/state"
    return upsert_state_table(spark, path, changes, initial=known)


def _timeline_log(spark, folder):
    legacy = _legacy_typed(spark, folder).select(
        "drug_code", "pm_update_date", F.lit(0).alias("_o1"), F.col("line_no").alias("_o2"))
    changes = _backfill_changes(spark, folder).select(
        "drug_code", "pm_update_date", F.lit(1).alias("_o1"), F.col("run_id").alias("_o2"))
    return legacy.unionByName(changes)


def pm_date_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence of PM dates of every product."""
    return report.pm_date_timeline(_timeline_log(spark, folder))


def history_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The native change log in the four-column layout of the legacy file.

    Imported lines come first in ``line_no`` order, then changes by run and
    code.  The CSV is written to its own folder, lines in position order;
    the returned rows are those lines with their 1-based position.
    """
    legacy = _legacy_typed(spark, folder).select(
        *schemas.HISTORY_CSV_COLUMNS, F.lit(0).alias("_o1"), F.col("line_no").alias("_o2"),
        F.lit("").alias("_o3"))
    changes = _backfill_changes(spark, folder).select(
        *schemas.HISTORY_CSV_COLUMNS, F.lit(1).alias("_o1"), F.col("run_id").alias("_o2"),
        F.col("drug_code").alias("_o3"))
    rows = with_position(legacy.unionByName(changes), ["_o1", "_o2", "_o3"])
    history_io.export_history_csv(rows, f"{job_dir(spark, 'history_export_csv')}/history_csv")
    return rows.select("pos", *schemas.HISTORY_CSV_COLUMNS)


def consecutive_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more consecutive observed runs of a code without a date."""
    obs = backfill.backfill_observations(_t(spark, folder, "check_feed"),
                                         _t(spark, folder, "page_fetches"))
    return report.failure_streaks(obs)


def _all_obs(spark, folder):
    return backfill.backfill_observations(_t(spark, folder, "check_feed"),
                                          _t(spark, folder, "page_fetches"))


def no_monograph_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose latest observation has no electronic monograph."""
    return report.no_monograph_products(_all_obs(spark, folder))


def error_rows_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's codes whose check ended in an error or failure."""
    return report.error_rows_all_runs(_all_obs(spark, folder))


# ---------------------------------------------------------------- audits

def unchecked_watch_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Watched codes no run ever checked."""
    return audit.unchecked_watch_codes(_t(spark, folder, "watchlist"), _t(spark, folder, "check_feed"),
                                       _t(spark, folder, "page_fetches"))


def aborted_run_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """For each aborted run, the watched codes it never checked."""
    return audit.aborted_run_leftovers(_t(spark, folder, "monitor_runs"),
                                       _t(spark, folder, "watchlist"),
                                       _t(spark, folder, "check_feed"),
                                       _t(spark, folder, "page_fetches"))


# ---------------------------------------------------------------- further reports

def code_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how often its PM date changed over the backfill."""
    return report.change_frequency(_backfill_changes(spark, folder))


def run_duration_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, duration and checks logged, to notice slow or stuck runs."""
    return audit.run_duration_health(_t(spark, folder, "monitor_runs"), _t(spark, folder, "check_feed"),
                                     _t(spark, folder, "page_fetches"))


def request_latency_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and outcome class, request counts and response times."""
    return audit.request_latency_per_run(_t(spark, folder, "page_fetches"))


def run_request_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, requests, back-off and the paced serial run time."""
    return audit.run_request_budget(_t(spark, folder, "page_fetches"))


# Age from which a product's PM date is listed for review.
STALE_AFTER_YEARS = 5


def stale_products(spark: SparkSession, folder: str) -> DataFrame:
    """Watched products whose current PM date is missing or older than
    ``STALE_AFTER_YEARS`` years before the latest run's date, for review.

    The current date is the state after the backfill (the latest change, else
    the legacy last known date); ``age_days`` counts from it to the latest run
    date of ``monitor_runs``, never from the clock.
    """
    runs = _t(spark, folder, "monitor_runs")
    latest_day = runs.where(F.col("run_id") == runs.select(F.max("run_id")).scalar()) \
        .select(F.max("run_date")).scalar()
    current = current_state_upsert(spark, folder)
    watched = watch.watchlist_ingest(_t(spark, folder, "watchlist")).select("drug_code")
    out = watched.join(current, "drug_code", "left").select(
        "drug_code", "pm_update_date", "last_run_id",
        F.datediff(latest_day, F.col("pm_update_date")).alias("age_days"))
    limit = F.add_months(latest_day, -12 * STALE_AFTER_YEARS)
    return out.where(F.col("pm_update_date").isNull() | (F.col("pm_update_date") < limit))


def host_request_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and host, requests and back-off against the monitor's rate limit."""
    return audit.host_request_budget(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_fetches"))


def watch_file_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill's changes for each watch spreadsheet that lists them.

    Writes the alerts, and one HTML table per run and spreadsheet, below a new
    job folder, and returns the alerts as written.
    """
    base = job_dir(spark, "watch_file_alerts")
    alerts_by_file(_backfill_changes(spark, folder), _t(spark, folder, "watchlist")).write.parquet(f"{base}/alerts")
    alerts = spark.read.parquet(f"{base}/alerts")
    report.alert_digest(alerts, ["run_id", "source_file"]).write.parquet(f"{base}/digests")
    return alerts


def watch_workbook_import(spark: SparkSession, folder: str) -> DataFrame:
    """The watched codes in the stored workbooks; unusable files go to a quarantine table.

    Fails when no file is usable.
    """
    base = job_dir(spark, "watch_workbook_import")
    read_stored_workbooks(_t(spark, folder, "watch_workbooks")).write.parquet(f"{base}/cells")
    cells = spark.read.parquet(f"{base}/cells")
    write_quarantine(cells.where("reason is not null").select("file_id", "reason"), f"{base}/quarantine")
    if cells.where("reason is null").isEmpty():
        raise ValueError(f"none of the watch workbooks is usable; see {base}/quarantine")
    codes = cells.select("file_id", "sheet_row", normalize_code("Drug_code").alias("drug_code"))
    return codes.where("drug_code != ''")


def resume_aborted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of the runs that stopped part-way, after checking the codes they never reached.

    The runs' requests are copied to a log of their own, and the next run's
    stored responses stand in for the site.
    """
    runs, feed, fetches = (_t(spark, folder, name) for name in ("monitor_runs", "check_feed", "page_fetches"))
    log = f"{job_dir(spark, 'resume_aborted_runs')}/requests"
    write_by_run(fetches.join(runs.where("status = 'aborted'"), "run_id", "left_semi"), log)
    resume.resume_aborted_runs(runs, _t(spark, folder, "watchlist"), feed, log,
                               lambda checks: resume.stored_answers(checks, fetches))
    return resume.completed_observations(runs, feed, log)


def _run_on_csv(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """All logged runs in turn with the history CSV at ``<base>/history`` as their only state; its lines with ``pos``."""
    checks = _observation_project(_resolve_attempts(_t(spark, folder, "page_fetches")))
    write_by_run(reduce_observations(checks, "check_id"), f"{base}/checks")
    history_io.write_csv_run(_legacy_typed(spark, folder), f"{base}/history", 0, order="line_no")
    checks = spark.read.parquet(f"{base}/checks")
    for run in sorted(r.run_id for r in checks.select("run_id").distinct().collect()):
        cycle.run_csv_cycle(_t(spark, folder, "watchlist"), checks.where(F.col("run_id") == run).drop("run_id"),
                            _t(spark, folder, "monitor_runs"), f"{base}/history", f"{base}/snapshot", run)
    lines = _legacy_history_import(history_io.read_legacy_csv(spark, f"{base}/history"))
    return lines.select(F.col("line_no").alias("pos"), *schemas.HISTORY_CSV_COLUMNS)


def csv_history_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The history CSV after every logged run in turn, when nothing else passes between runs.

    Pages are read once, for all runs; each run then meets the dates that the
    CSV holds by then.
    """
    return _run_on_csv(spark, folder, job_dir(spark, "csv_history_runs"))


def csv_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The history CSV without the lines that make the daily job report unchanged products again.

    Lines without a detection day get one, lines without a PM date go to a
    quarantine table, and repeats of a code's date go.  The repaired file is
    written beside the old one, and the daily job can go on with it.
    """
    base = job_dir(spark, "csv_history_repair")
    lines = fill_detection_days(_run_on_csv(spark, folder, base))
    write_quarantine(lines.where("pm_update_date is null"), f"{base}/quarantine")
    without_repeats(lines.where("pm_update_date is not null")).write.parquet(f"{base}/lines")
    kept = spark.read.parquet(f"{base}/lines")
    history_io.write_csv_run(kept, f"{base}/repaired", 0, order="pos")
    return kept.select("pos", "drug_code", "pm_update_date", "detected_on", "dpd_url")


# ---------------------------------------------------------------- second looks at alerts

def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a table of their own below a new job folder and read them back."""
    path = f"{job_dir(spark, name)}/{name}"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def alert_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What later checks say about each change of the backfill: a real update or a false alert."""
    return _alert_verdicts(backfill.backfill_replay(*_sources(spark, folder)))


def late_data_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that late feed events prove wrong or missing, written to a table."""
    found = review.late_data_corrections(_t(spark, folder, "check_feed"), _t(spark, folder, "monograph_history"), _t(spark, folder, "monitor_runs"))
    return _written(spark, found, "late_data_corrections")


def extraction_rule_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Which alerts would vanish or appear if pages with the no-monograph notice never gave a date."""
    return review.rule_trial(_t(spark, folder, "page_fetches"), _t(spark, folder, "monograph_history"), detect_no_monograph)


def change_proof_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored page behind each change of the request log, written to a table that outlives the log's pages."""
    return _written(spark, review.change_proof_pages(_t(spark, folder, "page_fetches"), _t(spark, folder, "monograph_history")), "change_proof_pages")


def site_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When a site refused the monitor's requests for several products in a row."""
    return _site_outages(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_fetches"))
