"""Schemas of the tables the monitor reads and writes."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONITOR_RUNS = _schema(
    ("run_id", LongType()), ("run_date", DateType()), ("started_at", TimestampType()),
    ("finished_at", TimestampType()), ("run_trigger", StringType()), ("status", StringType()),
    ("url_template", StringType()), ("max_retries", IntegerType()),
)

WATCHLIST = _schema(
    ("row_id", LongType()), ("source_file", StringType()), ("sheet_row", IntegerType()),
    ("Drug_code", StringType()), ("brand_name", StringType()), ("company", StringType()),
    ("added_on", DateType()), ("remarks", StringType()),
)

# The legacy history log, every field as text.
LEGACY_HISTORY = _schema(
    ("line_no", LongType()), ("drug_code", StringType()), ("pm_update_date", StringType()),
    ("detected_on", StringType()), ("dpd_url", StringType()),
)

CHECK_FEED = _schema(
    ("event_id", LongType()), ("run_id", LongType()), ("drug_code", StringType()),
    ("dpd_url", StringType()), ("pm_update_date", StringType()), ("fetch_status", StringType()),
    ("checked_on", DateType()), ("received_at", TimestampType()),
)

PAGE_FETCHES = _schema(
    ("fetch_id", LongType()), ("check_id", LongType()), ("run_id", LongType()),
    ("drug_code", StringType()), ("checked_on", DateType()), ("attempt", IntegerType()),
    ("requested_at", TimestampType()), ("url", StringType()), ("http_status", IntegerType()),
    ("error_class", StringType()), ("elapsed_ms", IntegerType()), ("body", StringType()),
)

# The typed history log: one row per detected change; run 0 holds imported lines.
HISTORY = _schema(
    ("drug_code", StringType()), ("pm_update_date", DateType()), ("detected_on", DateType()),
    ("dpd_url", StringType()), ("line_no", LongType()), ("pm_update_date_old", DateType()),
    ("fetch_status", StringType()), ("run_id", LongType()),
)

SNAPSHOT_COLUMNS = (
    "drug_code", "dpd_url", "pm_update_date", "fetch_status", "checked_on",
    "pm_update_date_old", "has_changed",
)

SNAPSHOT = _schema(
    ("drug_code", StringType()), ("dpd_url", StringType()), ("pm_update_date", DateType()),
    ("fetch_status", StringType()), ("checked_on", DateType()),
    ("pm_update_date_old", DateType()), ("has_changed", IntegerType()),
)

HISTORY_CSV_COLUMNS = ("drug_code", "pm_update_date", "detected_on", "dpd_url")

# One detected change, as the change log and the streams emit it.
CHANGE = _schema(
    ("drug_code", StringType()), ("run_id", LongType()), ("pm_update_date", DateType()),
    ("pm_update_date_old", DateType()), ("detected_on", DateType()),
    ("dpd_url", StringType()), ("fetch_status", StringType()),
)

__all__ = [
    "MONITOR_RUNS", "WATCHLIST", "LEGACY_HISTORY", "CHECK_FEED", "PAGE_FETCHES",
    "HISTORY", "SNAPSHOT", "SNAPSHOT_COLUMNS", "HISTORY_CSV_COLUMNS",
    "CHANGE",
]
