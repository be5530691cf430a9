"""History and state: what the monitor last knew about each code."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions import change_flag, coerce_date, normalize_code
from changewatch.operators.reduce import first_by

IMPORTED_RUN_ID = 0


def legacy_history_import(legacy: DataFrame) -> DataFrame:
    """Typed history lines: trimmed code, lenient dates, URL as stored, run 0.

    Every line is kept, repeats included; lines whose dates do not parse keep
    null dates here and are listed by ``history_bad_rows``.
    """
    return legacy.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        normalize_code("drug_code").alias("drug_code"),
        coerce_date("pm_update_date").alias("pm_update_date"),
        coerce_date("detected_on").alias("detected_on"),
        F.col("dpd_url").cast("string").alias("dpd_url"),
        F.lit(IMPORTED_RUN_ID).cast("bigint").alias("run_id"),
    )


def history_bad_rows(legacy: DataFrame) -> DataFrame:
    """Legacy lines whose PM date or detection date does not parse."""
    pm_bad = coerce_date("pm_update_date").isNull()
    det_bad = coerce_date("detected_on").isNull()
    return legacy.where(pm_bad | det_bad).select(
        "line_no", "drug_code", "pm_update_date", "detected_on",
        F.when(pm_bad & det_bad, F.lit("both"))
        .when(pm_bad, F.lit("pm_update_date"))
        .otherwise(F.lit("detected_on")).alias("bad_field"),
    )


def _latest_detection_order(detected_on: str = "detected_on") -> list[Column]:
    # Greatest detected_on first, a null detection counting as the latest,
    # then the later run, then the later line of the file.
    d = F.col(detected_on)
    return [d.isNotNull(), -F.unix_date(d), -F.coalesce(F.col("run_id"), F.lit(0)),
            -F.coalesce(F.col("line_no"), F.lit(0))]


def last_known(history: DataFrame) -> DataFrame:
    """Per code, the date on its most recently detected line.

    ``history`` is typed (``legacy_history_import`` or the native log).  It is
    the latest detection, not the greatest PM date; the chosen line's date may
    be null.  Columns: ``drug_code, pm_update_date_old, line_no, detected_on``.
    """
    h = history
    if "run_id" not in h.columns:
        h = h.withColumn("run_id", F.lit(IMPORTED_RUN_ID).cast("bigint"))
    if "line_no" not in h.columns:
        h = h.withColumn("line_no", F.lit(None).cast("bigint"))
    out = first_by(h, ["drug_code"], _latest_detection_order(),
                   ["drug_code", "pm_update_date", "line_no", "detected_on"])
    return out.withColumnRenamed("pm_update_date", "pm_update_date_old")


def state_as_of_date(history: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per code, the line with the greatest ``detected_on`` not after ``as_of``
    (ties to the greatest ``line_no``); undated lines are left out."""
    day = F.lit(as_of).cast("date")
    dated = history.where(F.col("detected_on").isNotNull() & (F.col("detected_on") <= day))
    return first_by(dated, ["drug_code"], [-F.unix_date("detected_on"), -F.col("line_no")],
                    ["drug_code", "pm_update_date", "detected_on"])


def seed_state(history: DataFrame) -> DataFrame:
    """State before the first replayed run, from a typed history log.

    Changes written by earlier runs (``run_id`` >= 1) win by greatest run;
    a code with none takes ``last_known`` over its imported lines.
    Columns: ``drug_code, state_date, state_run_id, state_detected_on``.
    """
    h = history
    if "run_id" not in h.columns:
        h = h.withColumn("run_id", F.lit(IMPORTED_RUN_ID).cast("bigint"))
    if "line_no" not in h.columns:
        h = h.withColumn("line_no", F.lit(None).cast("bigint"))
    run = F.coalesce(F.col("run_id"), F.lit(IMPORTED_RUN_ID))
    d = F.col("detected_on")
    order = [-run, d.isNotNull(), -F.unix_date(d), -F.coalesce(F.col("line_no"), F.lit(0))]
    out = first_by(h.withColumn("run_id", run), ["drug_code"], order,
                   ["drug_code", "pm_update_date", "run_id", "detected_on", "line_no"])
    return out.select(
        "drug_code",
        F.col("pm_update_date").alias("state_date"),
        F.when(F.col("run_id") > IMPORTED_RUN_ID, F.col("run_id")).alias("state_run_id"),
        F.col("detected_on").alias("state_detected_on"),
    )


def attach_last_known(observations: DataFrame, known: DataFrame, newer: DataFrame | None = None) -> DataFrame:
    """Left join on the code adding ``pm_update_date_old``; one row per observation.

    ``newer`` has dates that replace those of ``known``, null ones too.  The two are joined one after
    the other, so a ``known`` that is stored bucketed by code isn't shuffled.

    No broadcast hint: both sides grow with the number of codes, and AQE
    turns the join into a broadcast at run time only when the measured side
    is small.
    """
    joined = observations.join(known.select("drug_code", "pm_update_date_old"), "drug_code", "left")
    if newer is None:
        return joined
    joined = joined.join(newer.select("drug_code", F.struct("pm_update_date_old").alias("_newer")), "drug_code", "left")
    return joined.withColumn("pm_update_date_old", _newer_date()).drop("_newer")


def replace_known(known: DataFrame, newer: DataFrame | None = None) -> DataFrame:
    """Last known dates with those of ``newer`` in place of older ones, and its further codes."""
    if newer is None:
        return known
    newer = newer.select("drug_code", F.struct("pm_update_date_old").alias("_newer"))
    return known.join(newer, "drug_code", "full").select("drug_code", _newer_date().alias("pm_update_date_old"))


def _newer_date() -> Column:
    return F.when(F.col("_newer").isNotNull(), F.col("_newer.pm_update_date_old")).otherwise(F.col("pm_update_date_old"))


def flag_changes(joined: DataFrame) -> DataFrame:
    """Add ``has_changed`` from ``pm_update_date`` and ``pm_update_date_old``."""
    return joined.withColumn("has_changed", change_flag("pm_update_date", "pm_update_date_old"))


def changed_rows(snapshot: DataFrame) -> DataFrame:
    """Flagged snapshot rows as history rows, stamped with the detection day."""
    return snapshot.where(F.col("has_changed") == 1).select(
        "drug_code", "pm_update_date", F.col("checked_on").alias("detected_on"), "dpd_url")


def history_append(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Bag union by column name; nothing is removed or merged."""
    return history.unionByName(changes, allowMissingColumns=True)


#: Lines of a history file that are looked at together when detection days are filled in.
LINES_PER_BLOCK = 100_000


def fill_detection_days(lines: DataFrame) -> DataFrame:
    """Give each line without ``detected_on`` that of the nearest earlier line, in order of ``pos``.

    Before the first line that has one, its day is taken; if no line has one, all
    stay null.  Lines are looked at in blocks, and only each block's last day is
    passed on, so a long file needs no single task.
    """
    blocks = lines.withColumn("_block", F.floor(F.col("pos") / LINES_PER_BLOCK))
    in_block = Window.partitionBy("_block").orderBy("pos")
    last = blocks.groupBy("_block").agg(F.max_by("detected_on", F.when(F.col("detected_on").isNotNull(), F.col("pos"))).alias("_last"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = last.select("_block", F.last("_last", ignorenulls=True).over(before).alias("_before"))
    first = lines.where("detected_on is not null").select(F.min_by("detected_on", "pos")).scalar()
    here = F.last("detected_on", ignorenulls=True).over(in_block)
    filled = blocks.withColumn("detected_on", here).join(passed_on, "_block")
    return filled.withColumn("detected_on", F.coalesce("detected_on", "_before", first)).drop("_block", "_before")


def without_repeats(lines: DataFrame) -> DataFrame:
    """Drop each line whose PM date equals that of its code's line just before it, by detection day and ``pos``."""
    order = Window.partitionBy("drug_code").orderBy("detected_on", "pos")
    repeated = F.col("pm_update_date").eqNullSafe(F.lag("pm_update_date").over(order)) & (F.row_number().over(order) > 1)
    return lines.withColumn("_repeated", repeated).where("not _repeated").drop("_repeated")


def replay(observations: DataFrame, seed: DataFrame) -> DataFrame:
    """Snapshots of consecutive runs in one pass over dated observations.

    ``observations`` hold one row per code per run.  A code's state before a
    run is its latest non-null observed date in earlier runs, else its seed
    date, because the state moves exactly when a non-null date differs.  So
    ``pm_update_date_old`` is a running ``last(..., ignorenulls)`` over earlier
    runs; the window's partitions hold one row per run of a single code.
    ``seed`` has ``drug_code, pm_update_date_old``.
    """
    w = (Window.partitionBy("drug_code").orderBy("run_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    joined = observations.join(seed.select("drug_code", F.col("pm_update_date_old").alias("_seed")),
                               "drug_code", "left")
    out = joined.withColumn(
        "pm_update_date_old",
        F.coalesce(F.last("pm_update_date", ignorenulls=True).over(w), F.col("_seed")),
    ).drop("_seed")
    return flag_changes(out)


def changes_of(replayed: DataFrame) -> DataFrame:
    """The change log of a replay: one row per flagged observation."""
    return replayed.where(F.col("has_changed") == 1).select(
        "drug_code", "run_id", "pm_update_date", "pm_update_date_old",
        F.col("checked_on").alias("detected_on"), "dpd_url", "fetch_status")


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into a keyed current-state table.

    ``state`` and ``changes`` both carry ``drug_code, pm_update_date,
    last_run_id, detected_on``; per code the row of the greatest
    ``last_run_id`` wins (a null run, the imported state, loses).  Merging the
    same run again leaves the table unchanged.
    """
    cols = ["drug_code", "pm_update_date", "last_run_id", "detected_on"]
    rows = state.select(*cols).withColumn("_src", F.lit(0)).unionByName(
        changes.select(*cols).withColumn("_src", F.lit(1)))
    order = [F.col("last_run_id").isNull(), -F.col("last_run_id"), -F.col("_src")]
    return first_by(rows, ["drug_code"], order, cols)
