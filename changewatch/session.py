"""Session settings and the shared folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this package relies on.  Timestamps are UTC, AQE
# re-plans joins and partition counts from real sizes and splits skewed
# partitions, and Arrow carries data to the few Python steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Per-code streaming state lives off-heap in RocksDB, with changelog
    # checkpoints, so millions of codes do not weigh on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "changewatch",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or get a session with this package's settings.

    On a cluster, call with the cluster's master and leave the shuffle partition
    count to AQE; in local runs a partition count near the core count avoids
    hundreds of empty tasks.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Written tables and streaming checkpoints of this package live below it so
    that a lost executor or a restarted driver can find them.  Only a local
    session without the setting gets a fresh temporary folder, as in tests; on
    a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir adds a random sub-folder; its parent is the setting.
            configured = os.path.dirname(current.rstrip("/"))
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and written tables")
        configured = tempfile.mkdtemp(prefix="changewatch-")
        sc.setCheckpointDir(configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/changewatch/{name}/{uuid.uuid4().hex}"
