"""The command line runs a cycle and a backfill over stored tables."""

import json

from changewatch.__main__ import main
from changewatch.sources.history import read_legacy_csv


def test_cycle_and_backfill(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    main(["cycle", "--tables", folder, "--run-id", "48186", "--log", f"{scratch}/log",
          "--snapshot", f"{scratch}/snap", "--import-legacy"])
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(["cycle", "--tables", folder, "--run-id", "48186", "--log", f"{scratch}/log",
          "--snapshot", f"{scratch}/snap"])
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["summary"] == again["summary"]
    assert first["summary"]["codes_tested"] > 0
    main(["backfill", "--tables", folder, "--log", f"{scratch}/log2", "--runs-per-job", "30"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["changes_in_log"] > 0


def test_cycle_report_tables(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.01"
    main(["cycle", "--tables", folder, "--run-id", "48186", "--log", f"{scratch}/log",
          "--snapshot", f"{scratch}/snap", "--import-legacy", "--report", f"{scratch}/report"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    errors = spark.read.parquet(f"{scratch}/report/errors")
    assert errors.count() == out["errors"] > 0
    assert spark.read.parquet(f"{scratch}/report/summary").first().codes_tested == \
        out["summary"]["codes_tested"]


def test_daily_run_is_repeatable(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.01"
    args = ["daily", "--tables", folder, "--run-id", "48186", "--out", f"{scratch}/m"]
    main(args)
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(args)
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first == again and first["digests"] == 1
    log = spark.read.parquet(f"{scratch}/m/history")
    csv = spark.read.option("header", True).csv(f"{scratch}/m/history_csv")
    legacy_lines = spark.read.parquet(f"{folder}/monograph_history.parquet").count()
    assert csv.count() == log.count() == legacy_lines + first["summary"]["changes"]


def test_stream_commands(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    main(["stream", "--feed", f"{folder}/check_feed.parquet", "--history", folder,
          "--out", f"{scratch}/feed_out", "--checkpoint", f"{scratch}/feed_ck"])
    feed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(["stream", "--source", "fetches", "--feed", f"{folder}/page_fetches.parquet",
          "--history", folder, "--out", f"{scratch}/req_out", "--checkpoint", f"{scratch}/req_ck"])
    req = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert feed["changes"] > 0 and req["changes"] > 0


def test_history_csv_carries_on_from_an_exported_one(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    last = lambda: json.loads(capsys.readouterr().out.strip().splitlines()[-1])["summary"]
    main(["daily", "--tables", folder, "--run-id", "48184", "--out", f"{scratch}/m"])
    first = last()
    exported = [tuple(r) for r in read_legacy_csv(spark, f"{scratch}/m/history_csv").orderBy("line_no").collect()]
    args = ["csv-cycle", "--tables", folder, "--run-id", "48186", "--history-csv", f"{scratch}/csv", "--snapshot", f"{scratch}/s"]
    main([*args, "--start-from", f"{scratch}/m/history_csv"])
    found = last()
    main(args)
    assert last() == found
    lines = [tuple(r) for r in read_legacy_csv(spark, f"{scratch}/csv").orderBy("line_no").collect()]
    assert lines[: len(exported)] == exported
    assert len(lines) == len(exported) + found["changes"]
    assert first["codes_tested"] == found["codes_tested"] > 0
    # Without a history every date is a first sighting.
    main(["csv-cycle", "--tables", folder, "--run-id", "48186", "--history-csv", f"{scratch}/new", "--snapshot", f"{scratch}/s"])
    new = last()
    assert new["changes"] == new["dates_found"] == read_legacy_csv(spark, f"{scratch}/new").count()
