"""Reports over snapshots and change logs: digests, counts, timelines, streaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions import escape_html, is_error_status
from changewatch.operators.reduce import first_by

DIGEST_HEADER = ("<table><thead><tr><th>Product code</th><th>PM update date</th>"
                 "<th>Product Monograph</th></tr></thead><tbody>")
DIGEST_FOOTER = "</tbody></table>"


def alert_digest(changes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One HTML table per group of changes, rows ordered by code as text.

    ``changes`` carry ``drug_code, pm_update_date, dpd_url``; a group without
    changes has no rows and so gives no digest.  Values are escaped.  The
    digest is one string per group by definition; each row's markup is built
    before the shuffle, so only finished fragments are gathered.
    """
    url = F.coalesce(escape_html("dpd_url"), F.lit(""))
    row_html = F.concat(
        F.lit("<tr><td>"), escape_html("drug_code"), F.lit("</td><td>"),
        F.coalesce(F.date_format("pm_update_date", "yyyy-MM-dd"), F.lit("")),
        F.lit('</td><td><a href="'), url, F.lit('">'), url, F.lit("</a></td></tr>"),
    )
    rows = changes.select(*group_cols, "drug_code", row_html.alias("_row"))
    grouped = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.array_sort(F.collect_list(F.struct("drug_code", "_row"))).alias("_rows"),
    )
    html = F.concat(F.lit(DIGEST_HEADER),
                    F.array_join(F.transform("_rows", lambda r: r["_row"]), ""),
                    F.lit(DIGEST_FOOTER))
    return grouped.select(*group_cols, "n_changes", html.alias("html"))


def change_kind_counts(changes: DataFrame) -> DataFrame:
    """Per run: first sightings, moves to a later date and to an earlier date."""
    new, old = F.col("pm_update_date"), F.col("pm_update_date_old")
    return changes.groupBy("run_id").agg(
        F.min("detected_on").alias("detected_on"),
        F.count_if(old.isNull()).alias("first_sightings"),
        F.count_if(new > old).alias("forward"),
        F.count_if(new < old).alias("backward"),
    )


def run_health(replayed: DataFrame) -> DataFrame:
    """Per run of a replay: codes tested, dates found and changes."""
    return replayed.groupBy("run_id").agg(
        F.min("checked_on").alias("checked_on"),
        F.count(F.lit(1)).alias("codes_tested"),
        F.count("pm_update_date").alias("dates_found"),
        F.count_if(F.col("has_changed") == 1).alias("changes"),
    )


def pm_date_timeline(log: DataFrame) -> DataFrame:
    """Per code: its non-null dates in log order, the line count and the last date.

    ``log`` has ``drug_code, pm_update_date`` and two ordering columns
    ``_o1, _o2``.  A code's list is its own history, a few lines per code.
    """
    grouped = log.groupBy("drug_code").agg(
        F.array_sort(F.collect_list(F.struct("_o1", "_o2", "pm_update_date"))).alias("_lines"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    dates = F.filter(F.transform("_lines", lambda r: r["pm_update_date"]), lambda d: d.isNotNull())
    return grouped.select(
        "drug_code", dates.alias("dates"), "n_lines",
    ).withColumn("last_date", F.try_element_at("dates", F.lit(-1)))


def failure_streaks(observations: DataFrame, min_runs: int = 3) -> DataFrame:
    """Maximal runs of consecutive observations of a code without a date.

    Runs in which the code is not observed are skipped.  Each observation is
    tagged with the number of dated observations before it; undated rows with
    the same tag form one streak.  The window holds one row per run of one
    code.
    """
    w = Window.partitionBy("drug_code").orderBy("run_id")
    tagged = observations.withColumn(
        "_grp", F.count("pm_update_date").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    streaks = tagged.where(F.col("pm_update_date").isNull()).groupBy("drug_code", "_grp").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).alias("n_runs"),
        F.max_by("fetch_status", "run_id").alias("last_status"),
    )
    return streaks.where(F.col("n_runs") >= min_runs).select(
        "drug_code", "first_run_id", "last_run_id", "n_runs", "last_status")


def latest_observation(observations: DataFrame) -> DataFrame:
    """Each code's observation of its greatest run."""
    return first_by(observations, ["drug_code"], [-F.col("run_id")],
                    ["drug_code", "run_id", "fetch_status", "checked_on", "pm_update_date"])


def no_monograph_products(observations: DataFrame) -> DataFrame:
    """Codes whose latest observation says no electronic monograph exists."""
    return (latest_observation(observations)
            .where(F.col("fetch_status") == "NO_E_PM")
            .select("drug_code", "run_id", "checked_on"))


def error_rows_all_runs(observations: DataFrame) -> DataFrame:
    """Every run's codes whose status contains ``ERR`` or ``FAILED``."""
    return observations.where(is_error_status("fetch_status")).select(
        "run_id", "drug_code", "fetch_status", "checked_on")


def change_frequency(changes: DataFrame) -> DataFrame:
    """Per code over a change log: how often its PM date changed.

    Columns: ``n_changes``, ``n_backward`` (moves to an earlier date),
    ``first_change_run_id``, ``last_change_run_id`` and ``last_pm_update_date``
    (the date set by the latest change).  Pages that churn stand out from
    stable ones; frequent backward moves point at unreliable pages.
    """
    new, old = F.col("pm_update_date"), F.col("pm_update_date_old")
    return changes.groupBy("drug_code").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(old.isNotNull() & (new < old)).alias("n_backward"),
        F.min("run_id").alias("first_change_run_id"),
        F.max("run_id").alias("last_change_run_id"),
        F.max_by("pm_update_date", "run_id").alias("last_pm_update_date"),
    )
