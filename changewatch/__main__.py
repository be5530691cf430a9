"""Command line: run one monitor cycle, a backfill or a stream over stored tables.

Examples (with ``spark-submit`` or ``python -m changewatch``)::

    python -m changewatch cycle --tables /data/monitor --run-id 48186 \\
        --log /shared/history --snapshot /shared/snapshot
    python -m changewatch daily --tables /data/monitor --run-id 48186 --out /shared/monitor
    python -m changewatch backfill --tables /data/monitor --log /shared/history \\
        --first-run 48002 --last-run 48186 --runs-per-job 10
    python -m changewatch csv-cycle --tables /data/monitor --run-id 48186 \\
        --history-csv /shared/history_csv --start-from old_history.csv --snapshot /shared/snapshot
    python -m changewatch stream --feed /data/monitor/check_feed --history /data/monitor \\
        --out /shared/changes --checkpoint /shared/checkpoints/feed

``--tables`` is a folder holding ``watchlist``, ``monitor_runs``,
``monograph_history``, ``check_feed`` and ``page_fetches`` as Parquet.
``--history-csv`` names a CSV file, or a folder of them, to import instead of
``monograph_history``; for ``csv-cycle`` it is the folder that keeps the history.
"""

from __future__ import annotations

import argparse
import json
import sys

from changewatch.session import build_session, shared_dir
from changewatch.sources.tables import read_table


def _legacy(spark, args):
    """The history lines to import, from the CSV that was named or from the tables."""
    from changewatch.sources.history import read_legacy_csv

    return read_legacy_csv(spark, args.history_csv) if args.history_csv else read_table(spark, args.tables, "monograph_history")


def _cycle(spark, args) -> dict:
    from changewatch.plans import cycle

    def t(name):
        return read_table(spark, args.tables, name)

    legacy = _legacy(spark, args) if args.import_legacy or args.history_csv else None
    report = args.report or f"{args.snapshot.rstrip('/')}_report"
    if args.source == "feed":
        result = cycle.run_feed_cycle(t("check_feed"), args.log, args.snapshot, args.run_id,
                                      legacy=legacy, report_path=report)
    else:
        result = cycle.run_fetch_log_cycle(t("watchlist"), t("page_fetches"), t("monitor_runs"),
                                           args.log, args.snapshot, args.run_id, legacy=legacy,
                                           report_path=report)
    summary = result.summary.first().asDict()
    return {"run_id": args.run_id, "summary": summary, "errors": result.errors.count(),
            "report": report}


def _daily(spark, args) -> dict:
    from changewatch.plans.daily import run_daily

    def t(name):
        return read_table(spark, args.tables, name)

    r = run_daily(spark, t("watchlist"), t("page_fetches"), t("monitor_runs"), args.out,
                  args.run_id, legacy=_legacy(spark, args))
    return {"run_id": args.run_id, "summary": r.summary.first().asDict(),
            "errors": r.errors.count(), "digests": r.digest.count(), "out": args.out}


def _backfill(spark, args) -> dict:
    from changewatch.plans import backfill

    def t(name):
        return read_table(spark, args.tables, name)

    out = backfill.backfill_to_log(spark, t("check_feed"), t("page_fetches"), _legacy(spark, args),
                                   args.log, args.first_run, args.last_run, args.runs_per_job)
    return {"changes_in_log": out.count()}


def _csv_cycle(spark, args) -> dict:
    from pyspark.sql import functions as F

    from changewatch.operators.state import legacy_history_import
    from changewatch.plans import cycle
    from changewatch.sources import history

    if args.start_from:
        lines = legacy_history_import(history.read_legacy_csv(spark, args.start_from))
        history.write_csv_run(lines, args.history_csv, 0, order="line_no")
    watchlist, fetches, runs = (read_table(spark, args.tables, t) for t in ("watchlist", "page_fetches", "monitor_runs"))
    snapshot = cycle.run_csv_cycle(watchlist, cycle.run_checks(fetches, F.lit(args.run_id)), runs,
                                   args.history_csv, args.snapshot, args.run_id)
    return {"run_id": args.run_id, "summary": cycle.run_summary(snapshot).first().asDict(),
            "errors": cycle.error_rows(snapshot).count()}


def _stream(spark, args) -> dict:
    from changewatch.streaming import monitor

    ck = args.checkpoint.rstrip("/")
    seed = f"{ck}_seed"
    monitor.write_seed(read_table(spark, args.history, "monograph_history"), seed)
    if args.source == "fetches":
        monitor.start_request_store(spark, args.feed, f"{ck}/store", f"{ck}/ck_store",
                                    args.max_files_per_trigger).awaitTermination()
        monitor.start_changes(spark, f"{ck}/store/reduced", seed, args.out,
                              f"{ck}/ck_state").awaitTermination()
    else:
        for q in monitor.start_feed_stream(spark, args.feed, seed, args.out, args.checkpoint,
                                           args.max_files_per_trigger,
                                           available_now=not args.continuous):
            q.awaitTermination()
    return {"changes": monitor.resolve_change_log(spark, args.out).count()}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="changewatch", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master; default: the session's own")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("cycle", help="one detection cycle for one run")
    c.add_argument("--tables", required=True)
    c.add_argument("--run-id", type=int, required=True)
    c.add_argument("--log", required=True, help="native history log folder")
    c.add_argument("--snapshot", required=True, help="snapshot CSV folder, replaced")
    c.add_argument("--source", choices=("fetches", "feed"), default="fetches")
    c.add_argument("--import-legacy", action="store_true", help="import the legacy history as run 0")
    c.add_argument("--report", help="folder of run summaries and error lists; "
                                     "default: <snapshot>_report")
    d = sub.add_parser("daily", help="one cycle plus its digest and CSV exports below --out")
    d.add_argument("--tables", required=True)
    d.add_argument("--run-id", type=int, required=True)
    d.add_argument("--out", required=True)
    b = sub.add_parser("backfill", help="replay a range of runs into the history log")
    b.add_argument("--tables", required=True)
    b.add_argument("--log", required=True)
    b.add_argument("--first-run", type=int)
    b.add_argument("--last-run", type=int)
    b.add_argument("--runs-per-job", type=int)
    for command in (c, d, b):
        command.add_argument("--history-csv", help="import the history from this CSV file or folder")
    k = sub.add_parser("csv-cycle", help="one cycle whose only state is a history CSV folder")
    k.add_argument("--tables", required=True)
    k.add_argument("--run-id", type=int, required=True)
    k.add_argument("--history-csv", required=True, help="history CSV folder; the run's changes are added")
    k.add_argument("--start-from", help="CSV file or folder with the lines before the first run")
    k.add_argument("--snapshot", required=True, help="snapshot CSV folder, replaced")
    s = sub.add_parser("stream", help="stream the check feed or the request log into a change log")
    s.add_argument("--feed", required=True, help="folder of feed (or request log) Parquet files")
    s.add_argument("--source", choices=("feed", "fetches"), default="feed")
    s.add_argument("--history", required=True, help="folder holding monograph_history")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--continuous", action="store_true",
                   help="keep running instead of stopping (check feed only)")
    args = p.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    shared_dir(spark)
    run = {"cycle": _cycle, "daily": _daily, "backfill": _backfill, "csv-cycle": _csv_cycle,
           "stream": _stream}[args.command]
    print(json.dumps(run(spark, args), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
