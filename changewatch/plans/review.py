"""Second looks at the monitor's alerts: late data, other extraction rules, and stored proof."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.operators.observe import feed_observations, reduce_observations
from changewatch.operators.reduce import date_desc_nulls_first, first_by
from changewatch.operators.requests import observation_project, request_features, resolve_attempts, resolve_features
from changewatch.operators.state import changes_of, last_known, legacy_history_import, replay
from changewatch.session import shared_dir


def _sent_changes(events: pd.DataFrame, runs: list[int]) -> pd.DataFrame:
    """The changes of one code that were reported when each run's alerts were sent.

    ``events`` has the code's best event for each run and time of arrival;
    ``known_from`` is the first run whose alerts it could reach.
    """
    arrived = sorted(events.to_dict("records"), key=lambda e: e["known_from"], reverse=True)
    seed = arrived[0]["seed"]
    best: dict[int, tuple] = {}
    found = []
    for run in runs:
        while arrived and arrived[-1]["known_from"] <= run:
            event = arrived.pop()
            date = event["pm_update_date"]
            # As in the batch reduction: no date first, then the later date, the smaller status and id.
            rank = (date is not None, -date.toordinal() if date else 0, event["fetch_status"], event["event_id"], date)
            if event["run_id"] not in best or rank[:4] < best[event["run_id"]][:4]:
                best[event["run_id"]] = rank
        date = best[run][4] if run in best else None
        if date is not None:
            earlier = (best[r][4] for r in sorted(best, reverse=True) if r < run and best[r][4] is not None)
            if date != next(earlier, seed):
                found.append((events["drug_code"].iloc[0], run, date))
    return pd.DataFrame(found, columns=["drug_code", "run_id", "sent_date"])


def late_data_corrections(feed: DataFrame, legacy: DataFrame, runs: DataFrame) -> DataFrame:
    """Alerts that late feed events prove wrong or missing.

    A run's alerts are sent when the next run starts, from the events received by
    then.  Against a replay of all events, a change is ``missed`` or ``withdrawn``
    when only one of the two has it, and ``redated`` when the dates differ.  The
    latest run has sent nothing yet.  Only codes with a late event can differ, so
    only those are looked at run by run, in groups of a row for each run and time
    of arrival.
    """
    # The number of runs doesn't grow with the data.
    starts = sorted(tuple(r) for r in runs.select("run_id", F.unix_micros("started_at")).collect())
    seen = sorted(r.run_id for r in feed.select("run_id").distinct().collect())
    sent = [(run, start) for run in seen if (start := next((s for r, s in starts if r > run), None)) is not None]
    sent_runs = [run for run, _ in sent]
    no_rows = "drug_code string, run_id bigint, correction string, sent_date date, true_date date"
    if not sent:
        return feed.sparkSession.createDataFrame([], no_rows)
    cuts = F.array(*[F.struct(F.lit(run).cast("bigint").alias("run"), F.lit(at).alias("at")) for run, at in sent])
    received = F.unix_micros("received_at")
    known_from = F.get(F.filter(cuts, lambda c: (c["run"] >= F.col("run_id")) & (c["at"] >= received)), F.lit(0))["run"]

    events = feed_observations(feed, "received_at").withColumn("known_from", known_from)
    late = events.where(F.col("run_id").isin(sent_runs) & ~F.col("known_from").eqNullSafe(F.col("run_id"))).select("drug_code").distinct()
    order = date_desc_nulls_first("pm_update_date") + [F.col("fetch_status"), F.col("event_id")]
    best = first_by(events.where("known_from is not null"), ["drug_code", "run_id", "known_from"], order,
                    ["drug_code", "run_id", "known_from", "event_id", "fetch_status", "pm_update_date"])
    seed = last_known(legacy_history_import(legacy)).select("drug_code", "pm_update_date_old")
    groups = best.join(late, "drug_code", "left_semi").join(seed.withColumnRenamed("pm_update_date_old", "seed"), "drug_code", "left")
    reported = groups.groupBy("drug_code").applyInPandas(lambda group: _sent_changes(group, sent_runs), "drug_code string, run_id bigint, sent_date date")

    whole = changes_of(replay(reduce_observations(events, "event_id"), seed)).where(F.col("run_id").isin(sent_runs))
    true = whole.join(late, "drug_code", "left_semi").select("drug_code", "run_id", F.col("pm_update_date").alias("true_date"))
    both = true.join(reported, ["drug_code", "run_id"], "full").where("not true_date <=> sent_date")
    correction = F.when(F.col("sent_date").isNull(), "missed").when(F.col("true_date").isNull(), "withdrawn").otherwise("redated")
    return both.select("drug_code", "run_id", correction.alias("correction"), "sent_date", "true_date")


def _request_log_changes(checks: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every flagged observation of the request log, with its ``check_id``."""
    seed = last_known(legacy_history_import(legacy))
    return replay(reduce_observations(checks, "check_id"), seed).where("has_changed = 1")


def rule_trial(fetches: DataFrame, legacy: DataFrame, without_monograph: Callable[[Column], Column]) -> DataFrame:
    """Which alerts would vanish or appear if more pages counted as having no monograph.

    ``without_monograph`` takes the page column; where it is true for a page with
    status 200, regular requests give ``NO_E_PM`` and no date, whatever date the page
    holds.  Pages are read once; each set of rules is then replayed with its own
    state.  Nothing is written but a checkpoint.
    """
    shared_dir(fetches.sparkSession)
    attempt, page = F.col("attempt"), F.col("body")
    regular = (attempt >= 1) & (attempt <= 5) & (F.col("http_status") == 200) & page.isNotNull()
    requests = request_features(fetches, ruled_out=F.coalesce(F.when(regular, without_monograph(page)), F.lit(False))).checkpoint()
    trial = requests.withColumns({"status": F.when(F.col("ruled_out"), "NO_E_PM").otherwise(F.col("status")),
                                  "date_text": F.when(~F.col("ruled_out"), F.col("date_text"))})
    now, then = (_request_log_changes(observation_project(resolve_features(r)), legacy).select("drug_code", "run_id", F.col("pm_update_date").alias(name))
                 for r, name in ((requests, "now"), (trial, "then")))
    both = now.join(then, ["drug_code", "run_id"], "full").where("now is null or then is null")
    return both.select("drug_code", "run_id", F.when(F.col("then").isNull(), "vanishes").otherwise("appears").alias("effect"),
                       F.coalesce("now", "then").alias("pm_update_date"))


def change_proof_pages(fetches: DataFrame, legacy: DataFrame) -> DataFrame:
    """The stored page that each change of the request log was read from.

    Pages are read for their dates first; only the few requests that decided a
    change are then picked out with their bodies.
    """
    resolved = resolve_attempts(fetches)
    changed = _request_log_changes(observation_project(resolved), legacy).select("drug_code", "run_id", "pm_update_date", "check_id")
    proof = changed.join(resolved.select("check_id", F.col("deciding_fetch_id").alias("fetch_id")), "check_id")
    pages = fetches.select("fetch_id", "requested_at", "url", "body")
    return proof.join(pages, "fetch_id").dropDuplicates(["fetch_id"]).select(
        "drug_code", "run_id", "pm_update_date", "check_id", "fetch_id", "requested_at", "url", "body")


# Python workers receive this module by value; executors need only PySpark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
