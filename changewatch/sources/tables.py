"""Reading the monitor's stored tables from a folder of Parquet datasets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch import schemas

TABLE_SCHEMAS = {
    "monitor_runs": schemas.MONITOR_RUNS,
    "watchlist": schemas.WATCHLIST,
    "monograph_history": schemas.LEGACY_HISTORY,
    "check_feed": schemas.CHECK_FEED,
    "page_fetches": schemas.PAGE_FETCHES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files.

    The logs may be stored partitioned by ``run_id`` (see ``write_by_run``);
    known columns are then bound by name and type, in their usual order, since
    partition discovery would type ``run_id`` as int and put it last.  Extra
    columns follow.  The scan stays lazy, so filters on ``run_id`` prune
    partitions and Catalyst prunes unused columns.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    known = [f for f in schema.fields if f.name in df.columns]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in known], *extra)


def replace_partitions(df: DataFrame, path: str, column: str, cluster: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``column``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite for this write).

    By default every task writes its own rows, in parallel.  ``cluster`` first
    brings each partition value's rows together to avoid many small files;
    values with many rows are split over several tasks.
    Retrying the same write leaves one copy of its rows.
    """
    out = df.hint("rebalance", column) if cluster else df
    (out.write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy(column).parquet(path))


def replace_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Write ``df`` as the partition ``column = value`` of a Parquet table.

    The partition's earlier rows go even when ``df`` is empty, so a rerun that
    finds nothing leaves nothing of the first attempt.
    """
    df.drop(column).hint("rebalance").write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_by_run(df: DataFrame, path: str) -> None:
    """Store a log partitioned by ``run_id``, replacing only the runs present.

    With this layout a job over the latest run reads that run's files only:
    the ``run_id = max(run_id)`` filter becomes a partition filter.
    """
    replace_partitions(df, path, "run_id")



def write_bucketed(df: DataFrame, path: str, column: str, buckets: int) -> None:
    """Write ``df`` as a new Parquet table at ``path``, bucketed by ``column``, with one file for each bucket."""
    name = f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, column).write.bucketBy(buckets, column)
     .option("path", _absolute(df.sparkSession, path)).saveAsTable(name))
    df.sparkSession.sql(f"DROP TABLE {name}")  # the catalog's entry only, the files stay


def read_bucketed(spark: SparkSession, path: str, columns: str, column: str, buckets: int) -> DataFrame:
    """Read a table of ``write_bucketed``; joins and groups on ``column`` need no shuffle of it.

    Only tables of the catalog have buckets, so the folder has an entry there until
    the reader is made.  ``columns`` is the table's schema as DDL text.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    place = _absolute(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{place}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _absolute(spark: SparkSession, path: str) -> str:
    # The catalog would look for a relative path in its warehouse.
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()
