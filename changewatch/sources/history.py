"""The history log.

The legacy log is a text file (or a table of text columns) with one line per
change a past run saw.  The native log is Parquet partitioned by ``run_id``:
run 0 holds the imported legacy lines and every later run writes only its own
partition, so old rows are never rewritten.

Each write puts its rows into a new ``commit`` folder inside the partitions and
is then recorded, in one small file, in the table ``<log>_commits``.  Readers take each
run's latest recorded commit.  A write that stops before its record changes
nothing for them, so a run's old rows stay readable until the new ones are complete.
Once they are, the old ones are emptied, so the log can also be read as a plain table.

``<log>_state`` holds versions of the state: one row for each code, as of some run.
A cycle reads the latest version that still holds and only the runs after it.
Versions are bucketed by code, so a cycle joins them without a shuffle of theirs.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch import schemas
from changewatch.functions import coerce_date, normalize_code
from changewatch.operators.reduce import with_position
from changewatch.operators.state import IMPORTED_RUN_ID, legacy_history_import, replace_known, seed_state
from changewatch.sources.snapshot import CSV_OPTIONS
from changewatch.sources.tables import path_exists, read_bucketed, write_bucketed

# Columns of the native log besides the ``run_id`` partition.  Imported lines
# carry ``line_no``; replayed changes also keep the state they replaced and the
# status of the check that raised them.
LOG_COLUMNS = ("drug_code", "pm_update_date", "detected_on", "dpd_url", "line_no",
               "pm_update_date_old", "fetch_status")
_LOG_TYPES = {"drug_code": "string", "pm_update_date": "date", "detected_on": "date",
              "dpd_url": "string", "line_no": "bigint", "pm_update_date_old": "date",
              "fetch_status": "string"}

#: A new state version is stored when more than this many runs are newer than the last one.
RUNS_SINCE_STATE = 8

_RECORD_SCHEMA = "seq bigint, kind string, run_id bigint, commit string, buckets int"

#: Begins the names of the sub-folders that runs add to a history CSV folder.
_CSV_RUN = "run-"


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _csv_lines(spark: SparkSession, path: str, before_run: int | None = None) -> DataFrame:
    """The lines of a history CSV as text, with ``_place``, by which they sort in order."""
    raw = (spark.read.options(**CSV_OPTIONS).option("inferSchema", False).option("multiLine", True)
           .option("recursiveFileLookup", True).csv(path))
    for c in schemas.HISTORY_CSV_COLUMNS:
        if c not in raw.columns:
            raise ValueError(f"history file {path} has no column {c!r}")
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
    if before_run is not None:
        run = F.regexp_extract("_metadata.file_path", f"/{_CSV_RUN}([0-9]+)/[^/]*$", 1)
        raw = raw.where((run == "") | (F.try_to_number(run, F.lit("9" * 19)) < before_run))
    return raw.select(
        *[F.col(c).cast("string").alias(c) for c in schemas.HISTORY_CSV_COLUMNS],
        F.struct(folder.alias("folder"), F.col("_metadata.file_name").alias("file"),
                 F.monotonically_increasing_id().alias("at")).alias("_place"))


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy history CSV, one file or a folder of them, with every column
    as text, bound by header name.

    No schema is inferred, so ``007`` stays ``007``.  ``line_no`` counts the lines
    of all files in the order of their names, whatever order they are read in.
    """
    return with_position(_csv_lines(spark, path), ["_place"], "line_no").select("line_no", *schemas.HISTORY_CSV_COLUMNS)


def last_known_in_csv(spark: SparkSession, path: str, before_run: int | None = None) -> DataFrame:
    """``last_known`` of a history CSV: ``drug_code, pm_update_date_old``.

    Lines are compared by their place, so the file is neither sorted nor
    numbered.  ``before_run`` leaves out lines that that run or a later one added.
    A missing path is a first run: nothing is known.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], "drug_code string, pm_update_date_old date")
    lines = _csv_lines(spark, path, before_run)
    typed = lines.select(normalize_code("drug_code").alias("drug_code"), coerce_date("pm_update_date").alias("date"),
                         coerce_date("detected_on").alias("detected_on"), "_place")
    latest = F.struct(F.col("detected_on").isNull(), "detected_on", "_place")
    return typed.groupBy("drug_code").agg(F.max_by("date", latest).alias("pm_update_date_old"))


def write_csv_run(rows: DataFrame, path: str, run_id: int, order: str = "drug_code") -> None:
    """Add a run's lines to the end of the history CSV folder ``path``.

    They go into the run's own sub-folder, whose name sorts by run, so no old
    line is written again and a retried run leaves its lines once.
    """
    (rows.orderBy(order).select(*schemas.HISTORY_CSV_COLUMNS)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path.rstrip('/')}/{_CSV_RUN}{run_id:019d}"))


def history_scan(spark: SparkSession, source: DataFrame | str | None) -> DataFrame:
    """Typed history lines ``line_no, drug_code, pm_update_date, detected_on, dpd_url``.

    ``source`` is a table of text columns, a path to a Parquet table, to a CSV
    file or to a folder of them (a name that ends in ``csv``), or None.  A missing path is a first run and gives an empty typed
    table.
    """
    empty = spark.createDataFrame([], schemas.LEGACY_HISTORY)
    if source is None:
        legacy = empty
    elif isinstance(source, str):
        if not _exists(spark, source):
            legacy = empty
        elif source.rstrip("/").endswith("csv"):
            legacy = read_legacy_csv(spark, source)
        else:
            legacy = spark.read.parquet(source)
    else:
        legacy = source
    typed = legacy_history_import(legacy)
    return typed.select("line_no", "drug_code", "pm_update_date", "detected_on", "dpd_url")


def _log_frame(df: DataFrame, run_id: int | None) -> DataFrame:
    cols = []
    for c in LOG_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(_LOG_TYPES[c]).alias(c))
    if "run_id" in df.columns and run_id is None:
        cols.append(F.col("run_id").cast("bigint"))
    out = df.select(*cols)
    if run_id is not None:
        out = out.withColumn("run_id", F.lit(run_id).cast("bigint"))
    return out


class Commit(NamedTuple):
    """A finished write: of ``run_id``'s rows, or of the state after that run."""

    seq: int
    kind: str
    run_id: int
    commit: str
    buckets: int | None  # of a state version


def _records(spark: SparkSession, log_path: str) -> list[Commit]:
    """All finished writes, oldest first.  There is one for each run written, whatever the size of the data."""
    path = f"{log_path.rstrip('/')}_commits"
    if not _exists(spark, path):
        return []
    return sorted(Commit(*row) for row in spark.read.schema(_RECORD_SCHEMA).parquet(path).collect())


def _record(spark: SparkSession, log_path: str, kind: str, runs: list[int], commit: str, buckets: int | None = None) -> None:
    # One file, which appears whole or not at all.
    seq = max((r.seq for r in _records(spark, log_path)), default=0) + 1
    rows = spark.createDataFrame([(seq, kind, run, commit, buckets) for run in runs], _RECORD_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{log_path.rstrip('/')}_commits")


def committed_runs(spark: SparkSession, log_path: str) -> dict[int, Commit]:
    """The latest finished write of each run in the log; run 0 is the import."""
    return {r.run_id: r for r in _records(spark, log_path) if r.kind == "run"}


def write_imported(typed_legacy: DataFrame, log_path: str) -> None:
    """Write imported legacy lines as the log's run 0, replacing it.

    The import grows with the number of codes, so every task writes its own
    part files instead of gathering the partition in one task.
    """
    write_runs(typed_legacy.withColumn("run_id", F.lit(IMPORTED_RUN_ID)), log_path, [IMPORTED_RUN_ID], cluster=False)


def write_run(changes: DataFrame, log_path: str, run_id: int) -> None:
    """Write one run's changed rows as its partition, replacing its earlier ones."""
    write_runs(_log_frame(changes, run_id), log_path, [run_id])


def write_runs(rows: DataFrame, log_path: str, runs: list[int], cluster: bool = True) -> None:
    """Write the rows of ``runs`` into their partitions in one commit.

    All of ``runs`` get new rows, or none if ``rows`` has none for them; other
    runs stay as they are.  After a stop all of them still have their old rows.
    """
    spark, log_path = rows.sparkSession, log_path.rstrip("/")
    written_before = [run for run in runs if _exists(spark, f"{log_path}/run_id={run}")]
    commit = f"c-{uuid.uuid4().hex}"
    out = _log_frame(rows, None).withColumn("commit", F.lit(commit))
    (out.hint("rebalance", "run_id") if cluster else out).write.mode("append").partitionBy("run_id", "commit").parquet(log_path)
    _record(spark, log_path, "run", runs, commit)
    if written_before:
        _empty_others(spark, log_path, written_before, commit)


def _empty_others(spark: SparkSession, log_path: str, runs: list[int], commit: str) -> None:
    """Empty all other commits of ``runs``: replaced ones, and what stopped writes left."""
    rows = spark.read.schema(_stored_columns()).parquet(log_path)
    others = rows.where(F.col("run_id").isin(runs) & (F.col("commit") != commit)).select("run_id", "commit").distinct()
    nothing = spark.createDataFrame([], schemas.HISTORY).select(*LOG_COLUMNS).coalesce(1)
    for run, other in others.collect():
        nothing.write.mode("overwrite").parquet(f"{log_path}/run_id={run}/commit={other}")


def _stored_columns() -> str:
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in schemas.HISTORY.fields), "commit string"])


def _read_commits(spark: SparkSession, path: str, commits: list[Commit]) -> DataFrame:
    if not commits:
        return spark.createDataFrame([], schemas.HISTORY)
    rows = spark.read.schema(_stored_columns()).parquet(path)
    # Only partition columns are compared, so no other folder is read.
    wanted = F.concat_ws("/", "run_id", "commit").isin([f"{c.run_id}/{c.commit}" for c in commits])
    return rows.where(wanted).select(*LOG_COLUMNS, "run_id")


def read_log(spark: SparkSession, log_path: str, before_run: int | None = None,
             from_run: int | None = None) -> DataFrame:
    """The native log, optionally only runs before ``before_run`` and from ``from_run`` on (partition pruning)."""
    commits = [c for run, c in committed_runs(spark, log_path).items()
               if (before_run is None or run < before_run) and (from_run is None or run >= from_run)]
    return _read_commits(spark, log_path, commits).select(
        "drug_code", "pm_update_date", "detected_on", "dpd_url", "run_id", "line_no", "pm_update_date_old", "fetch_status")


def known_before(spark: SparkSession, log_path: str, run_id: int) -> DataFrame:
    """Each code's last known date before ``run_id``: ``drug_code, pm_update_date_old``."""
    return replace_known(*known_and_newer(spark, log_path, run_id))


def known_and_newer(spark: SparkSession, log_path: str, run_id: int) -> tuple[DataFrame, DataFrame | None]:
    """The last known dates as of a stored state, and those of later runs before ``run_id``, which replace them.

    Reads the latest state version that holds and the runs between it and
    ``run_id``.  A version holds as long as no run that it covers was written
    again.  When many runs are newer, a new version is stored first.  Without a
    version the first table has all dates and there is no second one.
    """
    base, later = _state_parts(spark, log_path, run_id)
    if len(later) > RUNS_SINCE_STATE:
        upto, commit = max(c.run_id for c in later), f"c-{uuid.uuid4().hex}"
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_bucketed(replace_known(*_known(spark, log_path, base, later)), _state_path(log_path, commit), "drug_code", buckets)
        _record(spark, log_path, "state", [upto], commit, buckets)
        base, later = _state_parts(spark, log_path, run_id)
    return _known(spark, log_path, base, later)


def _state_path(log_path: str, commit: str) -> str:
    return f"{log_path.rstrip('/')}_state/{commit}"


def _state_parts(spark: SparkSession, log_path: str, run_id: int) -> tuple[Commit | None, list[Commit]]:
    """The state version to start from, if any, and the runs to add to it."""
    records = _records(spark, log_path)
    runs = {r.run_id: r for r in records if r.kind == "run" and r.run_id < run_id}
    holds = [v for v in records if v.kind == "state" and v.buckets and v.run_id < run_id
             and all(r.seq < v.seq for r in runs.values() if r.run_id <= v.run_id)]
    base = max(holds, key=lambda v: (v.run_id, v.seq), default=None)
    return base, [r for r in runs.values() if base is None or r.run_id > base.run_id]


def _known(spark: SparkSession, log_path: str, base: Commit | None, later: list[Commit]) -> tuple[DataFrame, DataFrame | None]:
    """The dates of a state version, and those of later runs of the log."""
    lines = _read_commits(spark, log_path, later)
    newer = seed_state(lines).select("drug_code", F.col("state_date").alias("pm_update_date_old"))
    if base is None:
        return newer, None
    state = read_bucketed(spark, _state_path(log_path, base.commit), "drug_code string, pm_update_date_old date", "drug_code", base.buckets)
    return state, newer if later else None


def export_history_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write history rows in the legacy four-column CSV layout, in ``pos`` order.

    ``rows`` carry ``pos`` and the four columns, in order as ``with_position``
    returns them, and aren't sorted again.  The folder is replaced;
    its part files, read in name order, list the lines in ``pos`` order with
    the header ``drug_code,pm_update_date,detected_on,dpd_url``; null dates are
    empty fields.  Returns the folder read back with codes as text.
    """
    (rows.select(*schemas.HISTORY_CSV_COLUMNS)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))
    back = (rows.sparkSession.read.options(**CSV_OPTIONS).option("inferSchema", False)
            .option("multiLine", True).csv(path))
    missing = [c for c in schemas.HISTORY_CSV_COLUMNS if c not in back.columns]
    if missing:
        raise ValueError(f"exported history at {path} lacks {missing}")
    return back.select(
        F.col("drug_code").cast("string").alias("drug_code"),
        F.to_date("pm_update_date", "yyyy-MM-dd").alias("pm_update_date"),
        F.to_date("detected_on", "yyyy-MM-dd").alias("detected_on"),
        F.col("dpd_url").cast("string").alias("dpd_url"))
