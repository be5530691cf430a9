"""Streaming monitors: the check feed or the request log in, a change log out.

Both streams have two stages.  The first reduces each batch to one observation
per code and run and stores them.  The second folds them into keyed state
(``state.CodeState``), grouped by the trimmed code, with no timeout: a code's
state is never expired, since forgetting it would announce the product again as
a first sighting.  The output is an append-only change log of ``add``/``remove``
rows written by the exactly-once file sink; ``resolve_change_log`` turns it into
the current change list.  Stopping and restarting from the checkpoint folder
neither repeats nor loses a change.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewatch import schemas
from changewatch.functions import normalize_code
from changewatch.operators.observe import dedup_observations, reduce_observations
from changewatch.operators.reduce import first_by
from changewatch.operators.requests import observation_project, request_features, resolve_features
from changewatch.operators.state import last_known, legacy_history_import
from changewatch.sources.tables import path_exists, replace_partitions
from changewatch.streaming import state as _state_module
from changewatch.streaming.state import INPUT_SCHEMA, OUTPUT_SCHEMA, CodeState

# The state functions are shipped to Python workers by value, so executors need
# only PySpark, not this package.
cloudpickle.register_pickle_by_value(_state_module)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _file_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None):
    """A Parquet file stream over a folder of files, or over one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A single file is read through a one-name glob: the file source takes
        # a plain path as the base folder of its files.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def write_seed(legacy: DataFrame, path: str) -> None:
    """Write each code's last known date, the streams' starting state."""
    (last_known(legacy_history_import(legacy)).where("drug_code is not null")
     .select("drug_code", "pm_update_date_old").write.mode("overwrite").parquet(path))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, "batch_id")


def _observed(rows: DataFrame, source_id: str, version: int) -> DataFrame:
    """Observations, one per code and run, as input of the state."""
    return rows.select("drug_code", "run_id", F.lit(version).cast("bigint").alias("version"), F.col(source_id).alias("source_id"),
                       "fetch_status", "pm_update_date", "dpd_url", "checked_on")


def _started(writer, spark: SparkSession, available_now: bool) -> StreamingQuery:
    # Map state needs the RocksDB store.  A query keeps the settings it starts with.
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def start_changes(spark: SparkSession, reduced_path: str, seed_path: str, out_path: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Second stage: fold the stored observations into per-code state.

    The seed is read in the first batch of the stream only.
    """
    if not path_exists(spark, reduced_path):
        # Nothing arrived yet: an empty table gives the stream its folder.
        _write_batch(spark.createDataFrame([], INPUT_SCHEMA), reduced_path, -1)
    stream = spark.readStream.schema(INPUT_SCHEMA).parquet(reduced_path)
    seed = spark.read.schema("drug_code string, pm_update_date_old date").parquet(seed_path)
    out = stream.groupBy("drug_code").transformWithState(
        CodeState(), OUTPUT_SCHEMA, "append", "none", initialState=seed.groupBy("drug_code"))
    writer = (out.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _started(writer, spark, available_now)


def start_feed_reduce(spark: SparkSession, feed_path: str, reduced_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """First stage of the feed stream: store each batch reduced per code and run.

    The reduction is the batch job's, a partial aggregate: the hot code's many
    events are folded on each partition before the shuffle.  The best of a
    union is the best of the parts' bests, so the state can take batches in any
    order.  A retried batch replaces its own ``batch_id`` partition; should the
    next stage read a batch twice, the copy changes nothing.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        events = dedup_observations(batch.where("drug_code is not null"))
        _write_batch(_observed(events, "event_id", 0), reduced_path, batch_id)

    stream = _file_stream(spark, schemas.CHECK_FEED, feed_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _started(writer, spark, available_now)


def start_feed_stream(spark: SparkSession, feed_path: str, seed_path: str, out_path: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Read feed files as a stream with a declared schema and append changes.

    Two queries: the reduction per batch (stored below ``<checkpoint>/reduced``)
    and the per-code state.  With ``available_now`` the second starts when the
    first has read everything; otherwise both run side by side.
    """
    base = checkpoint.rstrip("/")
    first = start_feed_reduce(spark, feed_path, f"{base}/reduced", f"{base}/ck_reduce",
                              max_files_per_trigger, available_now)
    if available_now:
        first.awaitTermination()
    return [first, start_changes(spark, f"{base}/reduced", seed_path, out_path, f"{base}/ck_state", available_now)]


def start_request_store(spark: SparkSession, fetches_path: str, store_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """First stage of the request-log stream.

    Each batch's requests are stored first, compact (rules applied, page
    bodies dropped), below ``<store_path>/requests``, by run.  Every code and run
    with a request in the batch is then resolved anew from all its stored
    requests, and its observation is written below ``<store_path>/reduced``, where
    it replaces the one of earlier batches.  So neither the order of requests nor
    how they are cut into batches changes the result, and a batch reads only the
    runs that it has requests of.  A retried batch replaces its own partitions.
    """
    requests_path = f"{store_path}/requests"
    stream = _file_stream(spark, schemas.PAGE_FETCHES, fetches_path, max_files_per_trigger)
    compact = request_features(stream.where("drug_code is not null")).withColumn("code", normalize_code("drug_code"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in compact.schema.fields)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (rows.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("run_id", "batch_id").parquet(requests_path))
        stored = spark.read.schema(f"{columns}, batch_id bigint").parquet(requests_path)
        own = stored.where(F.col("batch_id") == batch_id).select("run_id", "code").distinct()
        runs = [r.run_id for r in own.select("run_id").distinct().collect()]
        whole = stored.where(F.col("run_id").isin(runs) & (F.col("batch_id") <= batch_id)).join(own, ["run_id", "code"], "left_semi")
        checks = reduce_observations(observation_project(resolve_features(whole)), "check_id")
        _write_batch(_observed(checks, "check_id", batch_id), f"{store_path}/reduced", batch_id)

    writer = compact.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _started(writer, spark, available_now)


def resolve_change_log(spark: SparkSession, out_path: str) -> DataFrame:
    """The current change list: per ``(drug_code, run_id)`` the latest log row,
    kept when it is an ``add``."""
    log = spark.read.schema(OUTPUT_SCHEMA).parquet(out_path)
    latest = first_by(log, ["drug_code", "run_id"], [-F.col("seq")],
                      [*schemas.CHANGE.fieldNames(), "op"])
    return latest.where(F.col("op") == "add").select(*schemas.CHANGE.fieldNames())
