"""Validation of the stored logs before they are used.

Each check returns the offending keys with a reason, ready to be written to a
quarantine table; the valid rows pass on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions import is_retryable, strict_date
from changewatch.functions.status import DEFAULT_MAX_RETRIES

# The status forms a check can end with.
STATUS_FORMS = r"\A(?:OK|OK_FALLBACK|NO_E_PM|NOT_FOUND|FAILED|HTTP_[0-9]{3}|REQUEST_ERR: .+)\z"


def attempt_log_violations(fetches: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Checks whose requests break the log's rules: one row per (check_id, problem).

    Problems: ``attempt_gap`` (attempts are not exactly 1..n),
    ``both_or_neither`` (a request has both or neither of status and error),
    ``early_fallback`` (a last-resort request without five retryable regular
    ones), ``after_decision`` (a request after the deciding one) and
    ``mixed_keys`` (requests of one check disagree on run, code, day or URL).
    The narrow request rows are shuffled once by check; copies of a request
    are dropped inside that partitioning.
    """
    a = F.col("attempt")
    narrow = (fetches.select("check_id", "fetch_id", "attempt", "run_id", "drug_code",
                             "checked_on", "url", "http_status", "error_class")
              .repartition("check_id")
              .dropDuplicates(["check_id", "fetch_id"]))
    retry = is_retryable("http_status", "error_class")
    regular = (a >= 1) & (a <= max_retries)
    decides = (regular & ~retry) | (a == max_retries + 1)
    keys = F.struct("run_id", "drug_code", "checked_on", "url")
    per_check = narrow.groupBy("check_id").agg(
        F.count(F.lit(1)).alias("n"),
        # A check holds a handful of requests: sets count distinct values
        # without the extra shuffles of Spark's distinct-aggregate rewrite.
        F.size(F.collect_set("attempt")).alias("n_attempts"),
        F.min("attempt").alias("lo"),
        F.max("attempt").alias("hi"),
        F.max(F.col("http_status").isNull() == F.col("error_class").isNull()).alias("bad_fields"),
        F.max(a == max_retries + 1).alias("has_fallback"),
        F.size(F.collect_set(F.when(regular & retry, a))).alias("n_retried"),
        F.max(regular & ~retry).alias("any_final"),
        F.min(F.when(decides, a)).alias("decided_at"),
        F.min(keys).alias("kmin"),
        F.max(keys).alias("kmax"),
    )
    problems = F.array(
        F.when((F.col("n") != F.col("n_attempts")) | (F.col("lo") != 1) | (F.col("hi") != F.col("n")),
               F.lit("attempt_gap")),
        F.when(F.col("bad_fields"), F.lit("both_or_neither")),
        F.when(F.col("has_fallback") & ((F.col("n_retried") < max_retries) | F.col("any_final")),
               F.lit("early_fallback")),
        F.when(F.col("hi") > F.col("decided_at"), F.lit("after_decision")),
        F.when(~F.col("kmin").eqNullSafe(F.col("kmax")), F.lit("mixed_keys")),
    )
    return (per_check.select("check_id", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def feed_bad_events(feed: DataFrame) -> DataFrame:
    """Feed events with an unknown status form, or date text that does not fit it.

    Rows are tested before copies are dropped, so only problem events are
    shuffled.
    """
    status, text = F.col("fetch_status"), F.col("pm_update_date")
    bad_status = ~F.coalesce(status.rlike(STATUS_FORMS), F.lit(False))
    dated = status.isin("OK", "OK_FALLBACK")
    bad_date = ((dated & text.isNotNull() & strict_date(text).isNull())
                | (~dated & text.isNotNull()))
    reason = F.when(bad_status, F.lit("status")).when(bad_date, F.lit("date"))
    return (feed.select("event_id", "run_id", "drug_code", "fetch_status", "pm_update_date",
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["event_id"]))
