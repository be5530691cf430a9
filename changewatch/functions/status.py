"""Rules for requests, check statuses and change flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP statuses and request errors after which the monitor waits and retries.
RETRY_HTTP_STATUSES = (403, 429, 500, 502, 503)
RETRY_ERROR_CLASSES = ("ConnectTimeout", "ReadTimeout")

# Seconds of back-off per attempt number: 4 s x attempt after a retryable HTTP
# status, 5 s x attempt after a timeout.
BACKOFF_HTTP_SECONDS = 4
BACKOFF_TIMEOUT_SECONDS = 5

# A status counts as an error when it contains one of these, case-sensitively.
ERROR_STATUS_PATTERN = "ERR|FAILED"

# Regular attempts per check before the single last-resort request.
DEFAULT_MAX_RETRIES = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_retryable(http_status: Column | str, error_class: Column | str) -> Column:
    """True for a response or error after which the monitor retries; never null."""
    s, e = _col(http_status), _col(error_class)
    return F.coalesce(
        F.coalesce(s.isin(*RETRY_HTTP_STATUSES), F.lit(False)) | e.isin(*RETRY_ERROR_CLASSES),
        F.lit(False),
    )


def backoff_seconds(attempt: Column | str, http_status: Column | str,
                    error_class: Column | str) -> Column:
    """Seconds waited after a retryable request, 0 otherwise."""
    a, s, e = _col(attempt), _col(http_status), _col(error_class)
    return (
        F.when(s.isin(*RETRY_HTTP_STATUSES), a * BACKOFF_HTTP_SECONDS)
        .when(e.isin(*RETRY_ERROR_CLASSES), a * BACKOFF_TIMEOUT_SECONDS)
        .otherwise(0)
    )


def request_outcome(http_status: Column | str, error_class: Column | str,
                    pm_date_text: Column | str, has_notice: Column | str) -> Column:
    """Status form of a regular (non-fallback) request that decides its check.

    200 gives ``OK`` when a labelled date was found, else ``NO_E_PM`` when the
    notice is present, else ``NOT_FOUND``; another status ``s`` gives ``HTTP_s``;
    an error gives ``REQUEST_ERR: <class>``.
    """
    s, e = _col(http_status), _col(error_class)
    return (
        F.when(s == 200,
               F.when(_col(pm_date_text).isNotNull(), F.lit("OK"))
               .when(F.coalesce(_col(has_notice), F.lit(False)), F.lit("NO_E_PM"))
               .otherwise(F.lit("NOT_FOUND")))
        .when(s.isNotNull(), F.concat(F.lit("HTTP_"), s.cast("string")))
        .otherwise(F.concat(F.lit("REQUEST_ERR: "), F.coalesce(e, F.lit(""))))
    )


def fallback_outcome(http_status: Column | str, fallback_text: Column | str) -> Column:
    """Status of the last-resort request: ``OK_FALLBACK`` or ``FAILED``."""
    ok = (_col(http_status) == 200) & _col(fallback_text).isNotNull()
    return F.when(ok, F.lit("OK_FALLBACK")).otherwise(F.lit("FAILED"))


def is_error_status(status: Column | str) -> Column:
    """True when a status contains ``ERR`` or ``FAILED``; null is not an error."""
    return F.coalesce(_col(status).rlike(ERROR_STATUS_PATTERN), F.lit(False))


def change_flag(new_date: Column | str, old_date: Column | str) -> Column:
    """1 when a new date exists and the last known one is missing or different.

    The fetch status plays no part: a failed check never flags, a first
    sighting always does, and a move to an earlier date counts.
    """
    n, o = _col(new_date), _col(old_date)
    return (n.isNotNull() & ~n.eqNullSafe(o)).cast("int")
