"""Requesting product pages and logging every request.

The monitor asks each watched code's page up to ``max_retries`` times and, if
every answer was retryable, once more as a last resort.  Fetching is the one
step with side effects, so it runs as a ``mapInPandas`` over codes grouped by
host: one partition talks to one host through one transport, serially and
with a minimum interval between requests, so scale comes from many hosts,
never from hitting one site harder.  Every request becomes one row of the
request log (the ``page_fetches`` layout), which is written out before any
other use, since Spark may run a task twice.

The transport is injected: a factory called once per partition returning a
function ``url -> (status, text)`` that raises on request errors; the error's
class name is logged.  A sleeper is injected as well, so tests run without
waiting.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch import schemas
from changewatch.functions import build_url, normalize_code
from changewatch.functions.status import (
    BACKOFF_HTTP_SECONDS,
    BACKOFF_TIMEOUT_SECONDS,
    DEFAULT_MAX_RETRIES,
    RETRY_ERROR_CLASSES,
    RETRY_HTTP_STATUSES,
)
from changewatch.session import shared_dir
from changewatch.sources.tables import path_exists, replace_partitions

Transport = Callable[[str], tuple[int, str]]

# Pages are handed on once they hold this many characters, so a task never keeps
# the pages of a whole batch of codes.
HELD_CHARACTERS = 1 << 24

_FETCH_COLUMNS = schemas.PAGE_FETCHES.fieldNames()


def fetch_check(url: str, transport: Transport, max_retries: int,
                sleep: Callable[[float], None]) -> list[dict]:
    """All requests of one check, in order: ``attempt, http_status, error_class,
    elapsed_ms, body, requested_at``."""
    out = []

    def request(attempt: int) -> dict:
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        t0 = time.perf_counter()
        try:
            status, text = transport(url)
            return {"attempt": attempt, "http_status": int(status), "error_class": None,
                    "elapsed_ms": int((time.perf_counter() - t0) * 1000), "body": text,
                    "requested_at": started}
        except Exception as exc:  # the class name is the logged outcome
            return {"attempt": attempt, "http_status": None, "error_class": type(exc).__name__,
                    "elapsed_ms": None, "body": None, "requested_at": started}

    for attempt in range(1, max_retries + 1):
        r = request(attempt)
        out.append(r)
        if r["http_status"] in RETRY_HTTP_STATUSES:
            sleep(BACKOFF_HTTP_SECONDS * attempt)
        elif r["http_status"] is None and r["error_class"] in RETRY_ERROR_CLASSES:
            sleep(BACKOFF_TIMEOUT_SECONDS * attempt)
        else:
            return out
    out.append(request(max_retries + 1))
    return out


def _fetch_partitions(transport_factory: Callable[[], Transport], max_retries: int,
                      min_interval: float, sleep: Callable[[float], None] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        pause = sleep or time.sleep
        for batch in batches:
            rows, held = [], 0
            for r in batch.itertuples(index=False):
                if min_interval:
                    pause(min_interval)
                for req in fetch_check(r.url, transport, max_retries, pause):
                    rows.append({
                        "fetch_id": int(r.check_id) * 8 + req["attempt"],
                        "check_id": int(r.check_id), "run_id": int(r.run_id),
                        "drug_code": r.drug_code, "checked_on": r.checked_on,
                        "url": r.url, **req,
                    })
                    held += len(req["body"] or "")
                if held >= HELD_CHARACTERS:
                    yield pd.DataFrame(rows, columns=_FETCH_COLUMNS)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=_FETCH_COLUMNS)
    return run


def host_of(url: str) -> Column:
    return F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit(""))


def new_checks(codes: DataFrame) -> DataFrame:
    """Checks to make, from ``run_id, run_date, url_template, drug_code``.

    Codes are trimmed and de-duplicated, so no page is requested twice in a
    run.  ``check_id`` is derived from the run and the code, so a re-run task
    produces the same ids.
    """
    return (codes.withColumn("drug_code", normalize_code("drug_code"))
            .where(F.col("drug_code").isNotNull() & (F.col("drug_code") != ""))
            .dropDuplicates(["run_id", "drug_code"])
            .select(
                F.col("run_id").cast("bigint").alias("run_id"), "drug_code",
                F.col("run_date").cast("date").alias("checked_on"),
                build_url(F.col("drug_code"), F.col("url_template")).alias("url"))
            .withColumn("check_id", F.pmod(F.xxhash64("run_id", "drug_code"), F.lit(1 << 59))))


def request_checks(checks: DataFrame, transport_factory: Callable[[], Transport],
                   max_retries: int = DEFAULT_MAX_RETRIES, min_interval: float = 2.5,
                   sleep: Callable[[float], None] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Request the page of every check (see ``new_checks``) and return the request log.

    Rows are grouped by URL host before fetching; ``fetch_id`` is derived from
    the check and the attempt.
    """
    host = host_of("url")
    grouped = (checks.repartition(partitions, host) if partitions
               else checks.repartition(host)).sortWithinPartitions("drug_code")
    fn = _fetch_partitions(transport_factory, max_retries, min_interval, sleep)
    return grouped.mapInPandas(fn, schemas.PAGE_FETCHES)


def page_fetch(codes: DataFrame, run_id: int, run_date: dt.date, url_template: str,
               transport_factory: Callable[[], Transport], **pacing) -> DataFrame:
    """Request every code's page in one run and return its request log.

    ``codes`` has ``drug_code``; ``pacing`` is passed on to ``request_checks``.
    """
    run = {"run_id": F.lit(run_id), "run_date": F.lit(run_date), "url_template": F.lit(url_template)}
    return request_checks(new_checks(codes.select("drug_code").withColumns(run)), transport_factory, **pacing)


def fetch_to_log(log: DataFrame, path: str) -> DataFrame:
    """Store a run's request log (one ``run_id`` partition, replaced on retry)
    and return it as stored; use the stored rows, never the live plan."""
    spark = log.sparkSession
    replace_partitions(log, path, "run_id")
    stored = spark.read.parquet(path)
    return stored.select(*_FETCH_COLUMNS)


def fetch_in_parts(checks: DataFrame, path: str, transport_factory: Callable[[], Transport],
                   codes_per_part: int = 200, **pacing) -> DataFrame:
    """Make the checks of a run that the request log at ``path`` doesn't have yet, and return the log.

    ``checks`` come from ``new_checks``, ``pacing`` goes on to ``request_checks``.
    They are made in parts of at most ``codes_per_part`` codes of each host, and
    each part's requests are added to the log in one commit before the next part
    starts.  A failed task, or a stop, repeats only the requests of its own part:
    every check that is made leaves at least one request in the log.
    """
    spark = checks.sparkSession
    shared_dir(spark)
    if path_exists(spark, path):
        made = spark.read.schema(schemas.PAGE_FETCHES).parquet(path).select("run_id", "check_id").distinct()
        checks = checks.join(made, ["run_id", "check_id"], "left_anti")
    # The monitor asks one host for one page at a time, so a host's codes are few
    # enough to be numbered together.
    turn = F.row_number().over(Window.partitionBy(host_of("url")).orderBy("run_id", "drug_code"))
    # Kept, since the checks left to make change with every part.
    open_checks = checks.withColumn("part", ((turn - 1) / codes_per_part).cast("int")).checkpoint()
    for part in range((open_checks.agg(F.max("part")).first()[0] or 0) + 1 if not open_checks.isEmpty() else 0):
        requests = request_checks(open_checks.where(F.col("part") == part).drop("part"), transport_factory, **pacing)
        requests.write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.schema(schemas.PAGE_FETCHES).parquet(path).select(*_FETCH_COLUMNS)


# Python workers receive this module by value; executors need only PySpark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
