"""The daily run: one cycle, its alert digest and the refreshed CSV exports.

Everything is written below one output folder:

* ``history``  -- the native log (run 0 = imported legacy lines),
* ``snapshot`` -- the published snapshot CSV, replaced every run,
* ``report``   -- per-run summary and error list,
* ``digests``  -- one HTML digest per run that found changes,
* ``history_csv`` -- the whole log in the legacy four-column layout.

Rerunning a run replaces that run's rows everywhere, so a retry after a stop
leaves one copy of each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch import schemas
from changewatch.operators.reduce import with_position
from changewatch.operators.report import alert_digest
from changewatch.operators.state import IMPORTED_RUN_ID
from changewatch.plans import cycle
from changewatch.plans.cycle import write_run_report
from changewatch.sources import history as history_io


@dataclass
class DailyResult:
    run_id: int
    snapshot: DataFrame
    summary: DataFrame
    errors: DataFrame
    digest: DataFrame
    history_csv: DataFrame


def run_daily(spark: SparkSession, watchlist: DataFrame, fetches: DataFrame, runs: DataFrame,
              out: str, run_id: int, legacy: DataFrame | None = None) -> DailyResult:
    """Run the cycle of ``run_id`` and refresh the digest and CSV exports below ``out``."""
    out = out.rstrip("/")
    if legacy is not None and IMPORTED_RUN_ID in history_io.committed_runs(spark, f"{out}/history"):
        legacy = None
    result = cycle.run_fetch_log_cycle(watchlist, fetches, runs, f"{out}/history",
                                       f"{out}/snapshot", run_id, legacy=legacy,
                                       report_path=f"{out}/report")
    changed = result.snapshot.where(F.col("has_changed") == 1)
    digest = write_run_report(alert_digest(changed, ["checked_on"]), f"{out}/digests", run_id)
    log = history_io.read_log(spark, f"{out}/history")
    ordered = log.select(
        *schemas.HISTORY_CSV_COLUMNS,
        F.coalesce("line_no", F.lit(0)).alias("_line"), F.col("run_id").alias("_run"))
    rows = with_position(ordered, ["_run", "_line", "drug_code"]).drop("_line", "_run")
    csv = history_io.export_history_csv(rows, f"{out}/history_csv")
    return DailyResult(run_id, result.snapshot, result.summary, result.errors, digest, csv)
