"""Observations: one checked code in one run, from the feed or the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions import normalize_code, strict_date
from changewatch.operators.reduce import date_desc_nulls_first, drop_copies, first_by


def feed_dedup(feed: DataFrame) -> DataFrame:
    """Each feed event once; redelivered copies share ``event_id`` and are identical."""
    return drop_copies(feed, "event_id")


def feed_observations(feed: DataFrame, *more: str) -> DataFrame:
    """Feed events as observations: trimmed code, strictly parsed date, and columns ``more`` as they are."""
    return feed.select(
        "event_id", "run_id",
        normalize_code("drug_code").alias("drug_code"),
        "dpd_url",
        strict_date("pm_update_date").alias("pm_update_date"),
        "fetch_status", "checked_on", *more,
    )


def reduce_observations(obs: DataFrame, id_col: str, keys=("drug_code", "run_id")) -> DataFrame:
    """One observation per code per run.

    The greatest date wins, a null date counting as greater than every date;
    ties go to the smallest status text, then the smallest ``id_col``.
    Identical copies of an event do not change the choice, so redelivered
    feed events need no separate de-duplication.
    """
    order = date_desc_nulls_first("pm_update_date") + [F.col("fetch_status"), F.col(id_col)]
    payload = [*keys, id_col, "dpd_url", "pm_update_date", "fetch_status", "checked_on"]
    return first_by(obs, list(keys), order, payload)


def dedup_observations(feed: DataFrame) -> DataFrame:
    """The feed reduced to one observation per ``(drug_code, run_id)``."""
    out = reduce_observations(feed_observations(feed), "event_id")
    return out.select("drug_code", "run_id", "event_id", "dpd_url", "pm_update_date",
                      "fetch_status", "checked_on")


def all_observations(feed: DataFrame | None, checks: DataFrame | None) -> DataFrame:
    """Observations of every run of the feed and of the request log, one per
    code per run, with a common ``source_id`` (event or check id) for ties."""
    parts = []
    if feed is not None:
        parts.append(feed_observations(feed).withColumnRenamed("event_id", "source_id"))
    if checks is not None:
        parts.append(checks.select(F.col("check_id").alias("source_id"), "run_id", "drug_code",
                                   "dpd_url", "pm_update_date", "fetch_status", "checked_on"))
    if not parts:
        raise ValueError("no observation source given")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return reduce_observations(union, "source_id")
