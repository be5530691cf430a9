"""Named streaming jobs over a folder of the monitor's tables.

Each job runs its stream to the end of the available input (``availableNow``)
with checkpoints in a new folder below the session's shared folder, then
returns the resolved change list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewatch.session import job_dir
from changewatch.sources.tables import read_table, table_path
from changewatch.streaming import monitor


def monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every PM date change of the check feed, read as a stream."""
    base = job_dir(spark, "monitor_stream")
    monitor.write_seed(read_table(spark, folder, "monograph_history"), f"{base}/seed")
    for q in monitor.start_feed_stream(spark, table_path(folder, "check_feed"), f"{base}/seed",
                                       f"{base}/changes", f"{base}/checkpoint"):
        q.awaitTermination()
    return monitor.resolve_change_log(spark, f"{base}/changes")


def fetch_log_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every PM date change of the request log, read as a stream."""
    base = job_dir(spark, "fetch_log_change_stream")
    monitor.write_seed(read_table(spark, folder, "monograph_history"), f"{base}/seed")
    store = monitor.start_request_store(spark, table_path(folder, "page_fetches"),
                                        f"{base}/requests", f"{base}/checkpoint_requests")
    store.awaitTermination()
    q = monitor.start_changes(spark, f"{base}/requests/reduced", f"{base}/seed",
                              f"{base}/changes", f"{base}/checkpoint_changes")
    q.awaitTermination()
    return monitor.resolve_change_log(spark, f"{base}/changes")
