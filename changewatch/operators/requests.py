"""The request log: every HTTP request of every check, resolved to check results.

A check of one code in one run makes up to ``max_retries`` regular requests
and, when all of them were retryable, one last-resort request.  The rules that
decide a check are evaluated per request in the JVM first; the page body is
dropped at that point, so no page text ever crosses a shuffle.  Resolution is
then a single aggregation on ``check_id`` whose groups hold at most a handful
of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions import normalize_code, strict_date
from changewatch.operators.reduce import drop_copies
from changewatch.functions.pages import detect_no_monograph, extract_fallback_date, with_pm_date
from changewatch.functions.status import (
    DEFAULT_MAX_RETRIES,
    backoff_seconds,
    fallback_outcome,
    is_retryable,
    request_outcome,
)


def fetch_log_dedup(fetches: DataFrame) -> DataFrame:
    """Each logged request once; copies share ``fetch_id`` and are identical."""
    return drop_copies(fetches, "fetch_id")


def request_features(fetches: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES,
                     **more: Column) -> DataFrame:
    """Per request: the rule values a check's resolution needs, without the body.

    Columns: the request keys, ``retryable``, ``decides`` (a regular request that
    is not retryable, or the last-resort request), ``status`` (the status form
    the request gives if it decides), ``date_text``, ``rule`` (which labelled
    rule found the date) and ``backoff``.  The three labelled rules run one
    after another and only while no earlier rule matched.  ``more`` names further
    values to work out for each request while its page is at hand.
    """
    attempt = F.col("attempt")
    regular = (attempt >= 1) & (attempt <= max_retries)
    fallback = attempt == max_retries + 1
    page = (F.col("http_status") == 200) & F.col("body").isNotNull()

    step = fetches.withColumns({"_regular": regular, "_fallback": fallback})
    step = with_pm_date(step, "body", when=F.col("_regular") & (F.col("http_status") == 200),
                        text="_pm", rule="_rule")
    step = step.withColumns({
        "_notice": F.when(F.col("_regular") & page & F.col("_pm").isNull(),
                          detect_no_monograph(F.col("body"))),
        "_fb": F.when(F.col("_fallback") & page, extract_fallback_date(F.col("body"))),
    })
    retryable = is_retryable("http_status", "error_class")
    return step.select(
        "fetch_id", "check_id", "run_id", "drug_code", "checked_on", "attempt", "url",
        "http_status", "error_class",
        retryable.alias("retryable"),
        ((F.col("_regular") & ~retryable) | F.col("_fallback")).alias("decides"),
        F.when(F.col("_fallback"), fallback_outcome("http_status", "_fb"))
        .otherwise(request_outcome("http_status", "error_class", "_pm", "_notice")).alias("status"),
        F.when(F.col("_fallback"), F.col("_fb")).otherwise(F.col("_pm")).alias("date_text"),
        F.when(F.col("_regular"), F.col("_rule")).alias("rule"),
        F.when(F.col("_regular") & retryable,
               backoff_seconds("attempt", "http_status", "error_class")).otherwise(0).alias("backoff"),
        *[value.alias(name) for name, value in more.items()],
    )


def resolve_attempts(fetches: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """One row per check: its keys, status, deciding attempt, date text and rule.

    The deciding request is the first non-retryable regular request, else the
    last-resort request; a check without one (a log that stops after retries)
    is ``FAILED`` with a null deciding attempt.  Copies of a request do not
    change a minimum, so the log needs no separate de-duplication here.
    The check's keys come from its first request.
    """
    return resolve_features(request_features(fetches, max_retries))


def resolve_features(features: DataFrame) -> DataFrame:
    """``resolve_attempts`` from the values that ``request_features`` gives for each request."""
    resolved = features.groupBy("check_id").agg(
        F.min(F.struct("attempt", "fetch_id", "run_id", "drug_code", "checked_on", "url")).alias("_first"),
        F.min(F.when(F.col("decides"),
                     F.struct("attempt", "fetch_id", "status", "date_text", "rule"))).alias("_d"),
        F.size(F.collect_set("fetch_id")).cast("bigint").alias("n_requests"),
    )
    return resolved.select(
        "check_id",
        F.col("_first.drug_code").alias("drug_code"),
        F.col("_first.run_id").alias("run_id"),
        F.col("_first.checked_on").alias("checked_on"),
        F.col("_first.url").alias("url"),
        F.coalesce(F.col("_d.status"), F.lit("FAILED")).alias("fetch_status"),
        F.col("_d.attempt").alias("deciding_attempt"),
        F.col("_d.fetch_id").alias("deciding_fetch_id"),
        F.when(F.col("_d.status").isin("OK", "OK_FALLBACK"), F.col("_d.date_text")).alias("date_text"),
        F.when(F.col("_d.status") == "OK", F.col("_d.rule")).alias("rule"),
        "n_requests",
    )


def observation_project(resolved: DataFrame) -> DataFrame:
    """The five-column observation of every check, failures included, with
    ``check_id`` and ``run_id``; an impossible date gives ``OK`` with a null date."""
    return resolved.select(
        "check_id",
        "run_id",
        normalize_code("drug_code").alias("drug_code"),
        F.col("url").alias("dpd_url"),
        strict_date("date_text").alias("pm_update_date"),
        "fetch_status",
        "checked_on",
    )


def check_retry_cost(fetches: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Requests, retries and back-off seconds per check, copies counted once."""
    attempt = F.col("attempt")
    one = (fetches.select("fetch_id", "check_id", "drug_code", "run_id", "attempt", "http_status",
                          "error_class")
           .repartition("check_id").dropDuplicates(["check_id", "fetch_id"]))
    retry = (attempt >= 1) & (attempt <= max_retries) & is_retryable("http_status", "error_class")
    return one.groupBy("check_id").agg(
        F.min(F.struct("attempt", "fetch_id", "drug_code", "run_id")).alias("_first"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(retry).alias("n_retries"),
        F.sum(F.when(retry, backoff_seconds("attempt", "http_status", "error_class")).otherwise(0))
        .cast("bigint").alias("backoff_seconds"),
        F.max(attempt == max_retries + 1).alias("fell_back"),
    ).select("check_id", F.col("_first.drug_code").alias("drug_code"),
             F.col("_first.run_id").alias("run_id"), "n_requests", "n_retries",
             "backoff_seconds", "fell_back")
