"""The published snapshot: seven columns of CSV with a header, replaced every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch import schemas

# Values are written and read exactly: Spark's CSV writer otherwise trims
# leading and trailing white space, which would change codes and statuses.
# Quotes are doubled, as other programs read and write them.
CSV_OPTIONS = {"header": "true", "sep": ",", "dateFormat": "yyyy-MM-dd", "nullValue": "",
               "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def snapshot_sink(snapshot: DataFrame, path: str, ordered: bool = False) -> None:
    """Replace the snapshot folder with ``snapshot`` as CSV: header, commas, no index.

    Dates are ``yyyy-MM-dd``, nulls are empty fields and ``has_changed`` is 0/1.
    With ``ordered`` the data lines follow ``drug_code`` as text across the
    folder's part files (a range-partitioned sort, not a single task).
    """
    out = snapshot.select(*schemas.SNAPSHOT_COLUMNS)
    if ordered:
        out = out.orderBy("drug_code")
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def snapshot_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a published snapshot back as typed rows.

    Columns bind by header name: the file is read as text first, then each
    column is cast by name, so a reordered file still reads correctly and
    codes keep their leading zeros.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("inferSchema", False)
           .option("multiLine", True).csv(path))
    missing = [c for c in schemas.SNAPSHOT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"snapshot at {path} lacks columns {missing}")
    return raw.select(
        F.col("drug_code").cast("string").alias("drug_code"),
        F.col("dpd_url").cast("string").alias("dpd_url"),
        F.to_date("pm_update_date", "yyyy-MM-dd").alias("pm_update_date"),
        F.col("fetch_status").cast("string").alias("fetch_status"),
        F.to_date("checked_on", "yyyy-MM-dd").alias("checked_on"),
        F.to_date("pm_update_date_old", "yyyy-MM-dd").alias("pm_update_date_old"),
        F.col("has_changed").cast("int").alias("has_changed"),
    )


def snapshot_publish(snapshot: DataFrame, path: str) -> DataFrame:
    """Publish ordered by code, replacing the folder, and read it back."""
    snapshot_sink(snapshot, path, ordered=True)
    return snapshot_scan(snapshot.sparkSession, path)
