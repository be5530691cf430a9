"""Column functions: every one takes and returns ``pyspark.sql.Column`` objects,
so they stay inside whole-stage code generation on the JVM."""

from changewatch.functions.codes import WHITESPACE, WS_CLASS, build_url, normalize_code
from changewatch.functions.dates import coerce_date, strict_date
from changewatch.functions.pages import (
    detect_no_monograph,
    extract_fallback_date,
    extract_pm_date,
    extract_pm_date_rule,
)
from changewatch.functions.status import (
    ERROR_STATUS_PATTERN,
    change_flag,
    is_error_status,
    is_retryable,
    request_outcome,
)
from changewatch.functions.html import escape_html

__all__ = [
    "WHITESPACE",
    "WS_CLASS",
    "build_url",
    "normalize_code",
    "coerce_date",
    "strict_date",
    "detect_no_monograph",
    "extract_fallback_date",
    "extract_pm_date",
    "extract_pm_date_rule",
    "ERROR_STATUS_PATTERN",
    "change_flag",
    "is_error_status",
    "is_retryable",
    "request_outcome",
    "escape_html",
]
