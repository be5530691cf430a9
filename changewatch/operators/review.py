"""Judging alerts afterwards, and telling site trouble from broken pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions import normalize_code
from changewatch.functions.status import is_retryable
from changewatch.operators.audit import request_host


def alert_verdicts(replayed: DataFrame) -> DataFrame:
    """What each change's later checks say about it.

    ``replayed`` holds the flagged observations of all runs, one per code and run.
    The code's next observation with a date confirms the change when it has the
    same date, reverts it when it has the one before, and otherwise replaces it;
    without one the change is open.  ``n_confirmations`` counts the checks that saw
    the change's date before any other date came.
    """
    runs = Window.partitionBy("drug_code").orderBy("run_id")
    date, later = F.col("pm_update_date"), F.lead("pm_update_date").over(runs)
    dated = replayed.where(date.isNotNull()).withColumns({
        "_next": later, "judged_run_id": F.lead("run_id").over(runs),
        "_new": (~date.eqNullSafe(F.lag("pm_update_date").over(runs))).cast("int")})
    # Observations in a row with one date have the same number.
    dated = dated.withColumn("_streak", F.sum("_new").over(runs))
    after = Window.partitionBy("drug_code", "_streak").orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    verdict = (F.when(F.col("_next").isNull(), "open").when(F.col("_next") == date, "confirmed")
               .when(F.col("_next") == F.col("pm_update_date_old"), "reverted").otherwise("replaced"))
    return dated.withColumn("n_confirmations", F.count(F.lit(1)).over(after)).where("has_changed = 1").select(
        "drug_code", "run_id", "pm_update_date", "pm_update_date_old", "fetch_status",
        verdict.alias("verdict"), "judged_run_id", "n_confirmations")


def site_outages(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Unbroken sequences of refused requests to one host that hit at least two codes.

    A request is refused when it would be retried.  Requests at the same moment
    count together, as refused only if all are.  ``pages`` and ``sites`` are
    request logs whose ids are counted apart; copies within a log count once.  A
    run asks a host for one page at a time, so its requests to one host fit a window.
    """
    def requests(log: DataFrame) -> DataFrame:
        return log.select("fetch_id", "run_id", request_host().alias("host"), "requested_at", normalize_code("drug_code").alias("code"),
                          is_retryable("http_status", "error_class").alias("refused")).dropDuplicates(["fetch_id"])

    moments = requests(pages).unionByName(requests(sites)).groupBy("run_id", "host", "requested_at").agg(
        F.min("refused").alias("refused"), F.count(F.lit(1)).alias("n"), F.collect_set("code").alias("codes"))
    answered = F.count_if(~F.col("refused")).over(Window.partitionBy("run_id", "host").orderBy("requested_at"))
    outages = moments.withColumn("_after", answered).where("refused").groupBy("run_id", "host", "_after").agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"), F.sum("n").alias("n_requests"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("drug_codes"))
    return outages.where(F.size("drug_codes") > 1).drop("_after")
