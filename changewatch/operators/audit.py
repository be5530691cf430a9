"""Audits across the watchlist, the history and the logs of checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions import normalize_code, strict_date
from changewatch.functions.status import DEFAULT_MAX_RETRIES, backoff_seconds
from changewatch.operators.requests import check_retry_cost
from changewatch.operators.watch import watchlist_ingest


def checked_codes(feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """``run_id, drug_code`` pairs that any feed event or logged request covers."""
    return (feed.select("run_id", normalize_code("drug_code").alias("drug_code"))
            .unionByName(fetches.select("run_id", normalize_code("drug_code").alias("drug_code"))))


def unchecked_watch_codes(watchlist: DataFrame, feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Watched codes no run ever checked, with their number of watchlist rows."""
    # Distinct first: the partial aggregate folds the canary code's many rows
    # before the shuffle, so the anti join meets one row per code.
    seen = checked_codes(feed, fetches).select("drug_code").distinct()
    return (watchlist_ingest(watchlist).join(seen, "drug_code", "left_anti")
            .select("drug_code", "n_rows"))


def unwatched_history_codes(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Codes with history lines that are not on the watchlist."""
    watched = watchlist_ingest(watchlist).select("drug_code")
    return (history.groupBy("drug_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("detected_on").alias("last_detected_on"))
        .join(watched, "drug_code", "left_anti"))


def repeated_history_lines(history: DataFrame) -> DataFrame:
    """``(drug_code, pm_update_date)`` recorded on two or more history lines."""
    return (history.where(F.col("pm_update_date").isNotNull())
            .groupBy("drug_code", "pm_update_date").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.min("detected_on").alias("first_detected_on"),
                F.max("detected_on").alias("last_detected_on"))
            .where(F.col("n_lines") >= 2))


def next_run_starts(runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    """For each of ``run_ids``, the start of the run with the smallest greater id.

    The given ids and the run table are put in one ordered list, each given id
    after the run row with the same id, and the next start is the first start
    time that follows.  The list has a row per run of the monitor, a few per
    day, so the un-partitioned window sorts a small table.
    """
    marks = run_ids.select("run_id", F.lit(None).cast("timestamp").alias("started_at"),
                           F.lit(1).alias("_mark"))
    rows = runs.select("run_id", "started_at", F.lit(0).alias("_mark")).unionByName(marks)
    after = Window.orderBy("run_id", "_mark").rowsBetween(1, Window.unboundedFollowing)
    nxt = rows.withColumn("next_started_at", F.first("started_at", ignorenulls=True).over(after))
    return nxt.where(F.col("_mark") == 1).select("run_id", "next_started_at")


def late_feed_events(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Feed events received after the next run had started, with the lateness."""
    events = feed.select("event_id", "run_id", "drug_code", "received_at")
    nxt = next_run_starts(runs, events.select("run_id").distinct())
    nxt = nxt.where(F.col("next_started_at").isNotNull())
    late = (events.join(nxt, "run_id")
            .where(F.col("received_at") > F.col("next_started_at")))
    lateness = F.floor((F.unix_micros("received_at") - F.unix_micros("next_started_at")) / F.lit(1_000_000))
    return (late.select("event_id", "run_id", "drug_code", "received_at",
                        lateness.cast("bigint").alias("lateness_seconds"))
            .dropDuplicates(["event_id"]))


def aborted_run_leftovers(runs: DataFrame, watchlist: DataFrame, feed: DataFrame,
                          fetches: DataFrame) -> DataFrame:
    """For each aborted run, the watched codes it never checked.

    The aborted runs are attached to every watched code through a scalar
    subquery holding their (few) ids and dates, then the pairs the run did
    check are removed with an anti join on ``(run_id, drug_code)``.
    """
    aborted = runs.where(F.col("status") == "aborted").select("run_id", "run_date")
    aborted_list = aborted.select(
        F.coalesce(F.collect_list(F.struct("run_id", "run_date")),
                   F.array().cast("array<struct<run_id:bigint,run_date:date>>"))).scalar()
    watched = watchlist_ingest(watchlist).select("drug_code")
    pairs = watched.select("drug_code", F.explode(aborted_list).alias("_r")).select(
        F.col("_r.run_id").alias("run_id"), F.col("_r.run_date").alias("run_date"), "drug_code")
    done = (checked_codes(feed, fetches)
            .join(aborted.select("run_id"), "run_id", "left_semi")
            .distinct())
    return pairs.join(done, ["run_id", "drug_code"], "left_anti").select("run_id", "run_date",
                                                                          "drug_code")


def status_counts_per_run(feed: DataFrame) -> DataFrame:
    """Feed events per run and status, copies once, with distinct codes."""
    events = feed.select("event_id", "run_id", "fetch_status",
                         normalize_code("drug_code").alias("drug_code")).dropDuplicates(["event_id"])
    return events.groupBy("run_id", "fetch_status").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_distinct("drug_code").alias("n_codes"))


def status_counts_fetch_log(resolved: DataFrame) -> DataFrame:
    """Checks per run and status, with distinct codes and distinct requests.

    ``resolved`` is ``resolve_attempts`` with ``n_requests`` per check.
    """
    return resolved.groupBy("run_id", "fetch_status").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_distinct("drug_code").alias("n_codes"),
        F.sum("n_requests").cast("bigint").alias("n_requests"))


def extraction_rule_mix(resolved: DataFrame) -> DataFrame:
    """Per run, how checks were decided: by which labelled rule, by the fallback,
    by the notice, by no match, or without a page."""
    status = F.col("fetch_status")
    rule = (F.when(status == "OK", F.col("rule"))
            .when(status == "OK_FALLBACK", F.lit("fallback"))
            .when(status == "NO_E_PM", F.lit("notice"))
            .when(status == "NOT_FOUND", F.lit("none"))
            .otherwise(F.lit("no_page")))
    return resolved.groupBy("run_id", rule.alias("rule")).agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(strict_date("date_text").isNull()).alias("n_null_dates"))


def run_duration_health(runs: DataFrame, feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per run of the monitor: its duration and how many checks it logged.

    ``n_checks`` counts distinct feed events and distinct checks of the
    request log; ``checks_per_minute`` divides them by the duration.  Aborted
    runs have no finish time and so no duration.  Slow or stuck runs show up
    as long durations or low rates.
    """
    checks = (feed.select("run_id", F.col("event_id").alias("_id"), F.lit(0).alias("_src"))
              .unionByName(fetches.select("run_id", F.col("check_id").alias("_id"),
                                          F.lit(1).alias("_src")))
              .distinct()
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_checks")))
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000)
    return (runs.select("run_id", "run_date", "status", secs.alias("duration_seconds"))
            .join(checks, "run_id", "left")
            .select("run_id", "run_date", "status", "duration_seconds",
                    F.coalesce("n_checks", F.lit(0)).alias("n_checks"),
                    F.when(F.col("duration_seconds") > 0,
                           F.coalesce("n_checks", F.lit(0)) * 60 / F.col("duration_seconds"))
                    .alias("checks_per_minute")))


def request_latency_per_run(fetches: DataFrame) -> DataFrame:
    """Per run and outcome class (``2xx`` ... ``5xx``, ``error``): requests,
    average and maximum response time, copies of a request counted once."""
    s = F.col("http_status")
    outcome = F.when(s.isNull(), F.lit("error")).otherwise(
        F.concat((s / 100).cast("int").cast("string"), F.lit("xx")))
    one = fetches.select("fetch_id", "run_id", "http_status", "elapsed_ms").dropDuplicates(["fetch_id"])
    return one.groupBy("run_id", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


# The monitor's pacing between checks: a delay before every code, and an extra
# pause before the 4th, 7th, 10th... code.
DELAY_PER_CODE_SECONDS = 2.5
EXTRA_PAUSE_SECONDS = 8
EXTRA_PAUSE_EVERY = 3


def run_request_budget(fetches: DataFrame) -> DataFrame:
    """Per run of the request log: checks, requests, back-off and the serial
    time the run needs under the monitor's pacing.

    ``paced_seconds`` = delay per check + the extra pauses + back-off seconds,
    a lower bound that ignores response times; compare it with the schedule
    to see whether a run fits its window.  Copies of a request count once.
    """
    per_check = check_retry_cost(fetches)
    runs = per_check.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.sum("n_requests").cast("bigint").alias("n_requests"),
        F.sum("backoff_seconds").cast("bigint").alias("backoff_seconds"),
        F.count_if("fell_back").alias("n_fallbacks"),
    )
    pauses = F.floor((F.col("n_checks") - 1) / EXTRA_PAUSE_EVERY) * EXTRA_PAUSE_SECONDS
    return runs.withColumn(
        "paced_seconds",
        F.col("n_checks") * DELAY_PER_CODE_SECONDS + pauses + F.col("backoff_seconds"))


def request_host(url: str = "url") -> Column:
    """The host that a URL names, in small letters, without user and port."""
    return F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def host_request_budget(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Per run and host: requests, back-off, and whether the site was asked too fast.

    ``pages`` and ``sites`` are request logs whose ids are counted apart; copies
    within a log count once.  ``pause_seconds`` is what the monitor's rate limit
    asks for between the first and the last check, ``elapsed_seconds`` what there
    was.  Checks are summed up first, so a busy host is no single group.
    """
    def requests(log: DataFrame, name: str) -> DataFrame:
        return log.select("fetch_id", F.lit(name).alias("log"), "check_id", "run_id", "attempt", "requested_at",
                          request_host().alias("host"),
                          backoff_seconds("attempt", "http_status", "error_class").alias("backoff")).dropDuplicates(["fetch_id"])

    backoff = F.when(F.col("attempt").between(1, DEFAULT_MAX_RETRIES), F.col("backoff")).otherwise(0)
    checks = requests(pages, "pages").unionByName(requests(sites, "sites")).groupBy("run_id", "host", "log", "check_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(backoff).alias("backoff"),
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
    hosts = checks.groupBy("run_id", "host").agg(
        F.count(F.lit(1)).alias("n_checks"), F.sum("n").alias("n_requests"), F.sum("backoff").cast("bigint").alias("backoff_seconds"),
        ((F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / F.lit(1e6)).alias("elapsed_seconds"))
    gaps = F.col("n_checks") - 1
    pauses = gaps * DELAY_PER_CODE_SECONDS + F.floor(gaps / EXTRA_PAUSE_EVERY) * EXTRA_PAUSE_SECONDS
    return hosts.withColumn("pause_seconds", pauses.cast("double")).withColumn("too_fast", F.col("elapsed_seconds") < F.col("pause_seconds"))
