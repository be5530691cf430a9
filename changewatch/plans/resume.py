"""Resuming runs that stopped part-way.

An aborted run has checked some of the watched codes.  Resuming it requests
only the codes it never reached and adds those requests to the run's stored
ones, marked ``resumed``; nothing that is stored changes.  Every code asked for
leaves at least one logged request, so resuming a run again requests nothing.

Where the answers come from is the caller's choice: ``fetch.request_checks``
with a transport asks the live site, ``stored_answers`` a request log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch import schemas
from changewatch.functions import normalize_code
from changewatch.functions.status import DEFAULT_MAX_RETRIES
from changewatch.operators.audit import aborted_run_leftovers
from changewatch.plans.backfill import backfill_observations
from changewatch.sources.fetch import new_checks


def read_request_log(spark: SparkSession, log_path: str) -> DataFrame:
    """A request log stored by run, with ``resumed``: true for requests made on resuming."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PAGE_FETCHES)
    log = spark.read.schema(f"{columns}, resumed boolean").parquet(log_path)
    return log.withColumn("resumed", F.coalesce("resumed", F.lit(False)))


def _runs_to_resume(runs: DataFrame, log: DataFrame) -> DataFrame:
    return runs.where("status = 'aborted'").join(log.select("run_id").distinct(), "run_id", "left_semi")


def stored_answers(checks: DataFrame, fetches: DataFrame) -> DataFrame:
    """Requests for ``checks``, answered as the next run of ``fetches`` was.

    A code gets the requests of its check (the one with the smallest
    ``check_id``) in the first run after the check's own.  Without such a check
    it gets one last-resort request with the error ``NoStoredAnswer``.
    """
    stored = fetches.withColumn("_code", normalize_code("drug_code"))
    # One row per run, so a window over all of them stays small.
    known = (fetches.select("run_id", F.col("run_id").alias("_stored")).distinct()
             .unionByName(checks.select("run_id").distinct(), allowMissingColumns=True)
             .groupBy("run_id").agg(F.max("_stored").alias("_stored")))
    later = Window.orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    following = known.select("run_id", F.min("_stored").over(later).alias("_next"))
    asked = checks.join(following, "run_id")
    first = stored.groupBy(F.col("run_id").alias("_next"), "_code").agg(F.min("check_id").alias("_check"))
    asked = asked.withColumn("_code", F.col("drug_code")).join(first, ["_next", "_code"], "left")
    answers = stored.select(F.col("check_id").alias("_check"), "attempt", "requested_at", "http_status",
                            "error_class", "elapsed_ms", "body")
    found = asked.join(answers, "_check", "left")
    missing = F.col("attempt").isNull()
    return found.withColumns({
        "error_class": F.when(missing, F.lit("NoStoredAnswer")).otherwise(F.col("error_class")),
        "requested_at": F.coalesce("requested_at", F.col("checked_on").cast("timestamp")),
        "attempt": F.coalesce("attempt", F.lit(DEFAULT_MAX_RETRIES + 1)),
    }).withColumn("fetch_id", F.col("check_id") * 8 + F.col("attempt")) \
        .dropDuplicates(["fetch_id"]).select(*schemas.PAGE_FETCHES.fieldNames())


def resume_aborted_runs(runs: DataFrame, watchlist: DataFrame, feed: DataFrame, log_path: str,
                        answer: Callable[[DataFrame], DataFrame]) -> None:
    """Check the codes that each aborted run of the request log never reached.

    ``answer`` turns checks (``run_id, drug_code, checked_on, url, check_id``)
    into logged requests, which are appended to their runs in one commit: a
    stop before it leaves the log as it was.
    """
    log = read_request_log(runs.sparkSession, log_path)
    aborted = _runs_to_resume(runs, log)
    left = aborted_run_leftovers(aborted, watchlist, feed, log)
    checks = new_checks(left.join(aborted.select("run_id", "url_template"), "run_id"))
    answer(checks).withColumn("resumed", F.lit(True)).write.mode("append").partitionBy("run_id").parquet(log_path)


def completed_observations(runs: DataFrame, feed: DataFrame, log_path: str) -> DataFrame:
    """One observation per code of every aborted run of the request log, ``resumed`` or not."""
    log = read_request_log(runs.sparkSession, log_path)
    aborted = _runs_to_resume(runs, log).select("run_id")
    log, feed = (df.join(aborted, "run_id", "left_semi") for df in (log, feed))
    before = backfill_observations(feed, log.where("not resumed")).withColumn("resumed", F.lit(False))
    after = backfill_observations(None, log.where("resumed")).withColumn("resumed", F.lit(True))
    return before.unionByName(after).select("run_id", "drug_code", "dpd_url", "pm_update_date", "fetch_status",
                                            "checked_on", "resumed")
