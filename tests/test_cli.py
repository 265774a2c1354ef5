"""Tests for the CLI, run on the edge-case tables."""

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.raw_files import write_raw_folder
from tallyhouse.sources.tables import read_raw_delivery
from tallyhouse.streaming.curated import CuratedStream
from tests.support import make_delivery, make_snapshot_row, write_snapshot_file


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line, exit_code=0):
        assert main(command_line.split()) == exit_code
        return json.loads(capsys.readouterr().out)

    return run_command


def test_daily_workflow_end_to_end(spark, run, awkward_dir, tmp_path):
    write_raw_folder(
        read_raw_delivery(spark, awkward_dir), f"{tmp_path}/raw", ["a", "b", "c"]
    )
    processed_arg = f"--processed {tmp_path}/processed"
    report = run(
        f"run --raw {tmp_path}/raw --files a b c {processed_arg} --namespace from_cli"
    )
    clean_count = report["clean_records"]
    assert len({answer["question"] for answer in report["answers"]}) == 4
    assert report["catalog"] == {
        "name": "spark_catalog",
        "implementation": "in-memory",
        "outlives_process": False,
    }
    assert spark.table("from_cli.v_transactions").count() == clean_count

    snapshot = run(f"withdraw {processed_arg}")["withdrawn"]
    assert run(f"compact {processed_arg}")["kept_rows"] == 0
    run(f"restore {processed_arg} --snapshot {snapshot}")
    assert run(f"compact {processed_arg}")["kept_rows"] == clean_count

    assert "rewritten" in run(
        f"erase {processed_arg} --discard {tmp_path}/discarded --months 24"
    )

    merge_command = (
        f"merge --raw {tmp_path}/raw --files a b c --output {tmp_path}/merged"
    )
    assert [run(merge_command)["written_rows"] for _ in range(2)] == [clean_count, 0]
    assert run(f"ledger {processed_arg} --output {tmp_path}/ledger")["restated_from"]

    assert (
        "customer_ranking"
        in run(
            f"dashboard {processed_arg} --output {tmp_path}/dash --start 2024-01-01"
        )["datasets"]
    )
    run(f"stream curated {processed_arg} --output {tmp_path}/stream")
    assert CuratedStream(spark, f"{tmp_path}/stream").read().count() == clean_count


def test_loads_custom_date_formats_alongside_single_file_snapshots(
    spark, run, tmp_path
):
    headers = [("T1", "C1", "5/1/2024", "1", "approved")]
    details = [("T1", "buy", "1", "1")]
    write_raw_folder(make_delivery(spark, headers, details), f"{tmp_path}/raw")
    write_snapshot_file(
        tmp_path / "processed",
        "transactions_20240101_000000.parquet",
        [make_snapshot_row("T2")],
    )
    load_command = f"load --raw {tmp_path}/raw --processed {tmp_path}/processed"
    assert run(load_command)["clean_records"] == 0
    assert (
        run(f"{load_command} --date-formats d/M/yy", exit_code=1)["message"]
        == "Not a date format: d/M/yy"
    )
    assert run(f"{load_command} --date-formats yyyy-M-d d/M/yyyy")["clean_records"] == 1
    run(f"publish --processed {tmp_path}/processed --namespace mixed")
    dates_df = spark.table("mixed.v_transactions").selectExpr(
        "transaction_id", "string(transaction_date)"
    )
    assert sorted(dates_df.collect()) == [("T1", "2024-01-05"), ("T2", "2024-01-01")]


def test_backfill_and_query(spark, run, awkward_dir, tmp_path):
    report = run(
        f"backfill --archive {awkward_dir}/deliveries.parquet --output {tmp_path}/backfill"
    )
    assert report["curated"] > 0 and report["failed"] > 0
    run(f"query top_transactions --tables {awkward_dir} --output {tmp_path}/top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 5


def test_failure_is_reported_with_its_cause(run, tmp_path):
    report = run(f"load --raw {tmp_path} --processed {tmp_path}/processed", exit_code=1)
    assert report == {
        "status": "error",
        "message": f"The headers file is missing: {tmp_path}/headers.csv",
    }
