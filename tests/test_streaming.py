"""Tests for streaming jobs with out-of-order data and mid-batch failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.queries import loading
from tallyhouse.queries.statements import render_sql
from tallyhouse.sources import folders, snapshots
from tallyhouse.sources.tables import read_raw_delivery, read_snapshot_rows, read_table
from tallyhouse.streaming.alerts import RejectionAlerts
from tallyhouse.streaming.base import CheckpointError, StreamJob
from tallyhouse.streaming.curated import (
    CuratedStream,
    CustomerVolumes,
    InventoryPosition,
    MonthlyApprovals,
)
from tallyhouse.streaming.loading import DeliveryLoader, RecordMatcher
from tallyhouse.streaming.replay import replay_in_batches
from tests.support import (
    assert_same_records,
    query_duckdb_records,
    collect_records,
    make_snapshot_row,
    create_snapshot_df,
)

SNAPSHOT_JOBS = {
    "stream_curated_transactions": CuratedStream,
    "stream_approved_by_month": MonthlyApprovals,
    "stream_customer_volume_3m": CustomerVolumes,
    "stream_inventory_position": InventoryPosition,
    "stream_rejection_alerts": RejectionAlerts,
}


@pytest.fixture
def stops(monkeypatch):
    """Inject a failure right after each table commits its second batch, then restart the query as a scheduler would."""
    original_move = folders.move
    original_start = StreamJob.start
    failure_paths = []

    def move_then_fail(spark, source, target):
        original_move(spark, source, target)
        if target.endswith("version=1"):
            failure_paths.append(target)
            raise RuntimeError("stopped by the test")

    def start_with_retries(job, *streams):
        while True:
            query = original_start(job, *streams)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)

    monkeypatch.setattr(folders, "move", move_then_fail)
    monkeypatch.setattr(StreamJob, "start", start_with_retries)
    yield
    assert failure_paths


def assert_rejects_fresh_checkpoint(job):
    Path(job.folder, "checkpoint").rename(Path(job.folder, "former checkpoint"))
    with pytest.raises(CheckpointError):
        job.start()


@pytest.mark.parametrize("name", SNAPSHOT_JOBS)
def test_snapshot_jobs_handle_out_of_order_data_and_restarts(
    spark, awkward_dir, folder, stops, name
):
    snapshot_df = read_snapshot_rows(spark, awkward_dir)
    job = SNAPSHOT_JOBS[name](spark, folder)
    result_df = replay_in_batches(
        job, snapshot_df, arrival=F.hash("transaction_id", "run_at"), waves=4
    )
    assert_same_records(
        collect_records(result_df), query_duckdb_records(awkward_dir, render_sql(name))
    )
    assert_rejects_fresh_checkpoint(job)


def test_record_matcher_handles_out_of_order_data_and_restarts(
    spark, awkward_dir, folder, stops
):
    headers_df, details_df, customers_df = read_raw_delivery(spark, awkward_dir)
    job = RecordMatcher(spark, folder, customers_df)
    result_df = replay_in_batches(
        job, headers_df, details_df, arrival=F.hash("line_no"), waves=4
    )
    assert_same_records(
        collect_records(result_df),
        query_duckdb_records(awkward_dir, render_sql("clean_transactions")),
    )
    assert not Path(folder, "clean/changes/version=0/sign=-1").exists()
    assert_rejects_fresh_checkpoint(job)


def test_delivery_loader_handles_restarts_and_quarantines_failed_deliveries(
    spark, awkward_dir, folder, stops
):
    job = DeliveryLoader(spark, folder)
    loaded_df = replay_in_batches(
        job, read_table(spark, awkward_dir, "deliveries"), arrival=F.hash("delivery_id")
    )
    reports = loading.delivery_run_reports(spark, awkward_dir).collect()
    expected_counts = {
        report.delivery_id: report.clean_records
        for report in reports
        if report.clean_records
    }
    assert dict(loaded_df.groupBy("delivery_id").count().collect()) == expected_counts
    expected_failures = [
        (report.delivery_id, report.message) for report in reports if report.message
    ]
    assert sorted(job.failures().select("delivery_id", "message").collect()) == sorted(
        expected_failures
    )
    assert_rejects_fresh_checkpoint(job)


def test_merge_between_stream_runs_does_not_skip_a_batch(spark, tmp_path, folder):
    def create_clean_df(transaction_id):
        return create_snapshot_df(spark, [make_snapshot_row(transaction_id)]).drop(
            "run_at"
        )

    processed_dir = f"{tmp_path}/processed"
    job = CuratedStream(spark, folder)
    snapshots.write_snapshot(create_clean_df("T1"), processed_dir)
    job.start(snapshots.stream_snapshots(spark, processed_dir)).awaitTermination()
    job.curated.merge_delivery(create_clean_df("T2"))
    snapshots.write_snapshot(create_clean_df("T3"), processed_dir)
    job.start(snapshots.stream_snapshots(spark, processed_dir)).awaitTermination()
    assert sorted(row.transaction_id for row in job.read().collect()) == [
        "T1",
        "T2",
        "T3",
    ]


def test_report_includes_external_commits(spark, folder):
    job = MonthlyApprovals(spark, folder)
    job.apply(create_snapshot_df(spark, [make_snapshot_row("T1")]), 0)
    job.curated.merge_runs(create_snapshot_df(spark, [make_snapshot_row("T2")]))
    job.apply(create_snapshot_df(spark, [make_snapshot_row("T3")]), 1)
    assert job.read().collect() == [("2024-01", 3, 30.0)]


def test_month_is_dropped_when_all_its_rows_are_retracted(spark, folder):
    job = MonthlyApprovals(spark, folder)
    job.apply(create_snapshot_df(spark, [make_snapshot_row("T1", date(2024, 2, 1))]), 0)
    job.apply(
        create_snapshot_df(
            spark,
            [make_snapshot_row("T1", date(2024, 1, 31), run=2, transaction_amount=7.0)],
        ),
        1,
    )
    assert job.read().collect() == [("2024-01", 1, 7.0)]


def test_volume_window_slides_forward_and_backward(spark, folder):
    job = CustomerVolumes(spark, folder)
    batches = [
        (make_snapshot_row("T1", date(2024, 2, 29)), ["C1"]),
        (make_snapshot_row("T2", date(2024, 9, 1), customer_id="C2"), ["C2"]),
        (
            make_snapshot_row(
                "T2", date(2024, 5, 31), run=2, transaction_status="pending"
            ),
            ["C1"],
        ),
    ]
    for batch_id, (incoming_row, expected_customer_ids) in enumerate(batches):
        job.apply(create_snapshot_df(spark, [incoming_row]), batch_id)
        assert job.anchor() == incoming_row["transaction_date"]
        assert [
            volume.customer_id for volume in job.read().collect()
        ] == expected_customer_ids


def test_backdated_opening_with_mistyped_year_restates_closing_positions(spark, folder):
    job = InventoryPosition(spark, folder)
    job.apply(
        create_snapshot_df(
            spark, [make_snapshot_row("T1", 1, price=3.0), make_snapshot_row("T2", 2)]
        ),
        0,
    )
    assert [position[1:] for position in job.read().collect()] == [(1, 1.0, 5.0)]
    job.apply(
        create_snapshot_df(spark, [make_snapshot_row("T3", date(202, 1, 1), run=2)]), 1
    )
    assert [position[1:] for position in sorted(job.read().collect())] == [
        (1, 1.0, 3.0),
        (1, 2.0, 4.0),
    ]


def test_processed_folder_can_be_read_as_stream(spark, tmp_path, folder):
    processed_dir = f"{tmp_path}/processed"
    job = CuratedStream(spark, folder)
    for day in (5, 3, 4):
        clean_df = create_snapshot_df(spark, [make_snapshot_row("T1", day)]).drop(
            "run_at"
        )
        snapshots.stage_snapshot(
            create_snapshot_df(spark, [make_snapshot_row("never published")]),
            processed_dir,
        )
        snapshots.write_snapshot(clean_df, processed_dir)
        job.start(snapshots.stream_snapshots(spark, processed_dir)).awaitTermination()
    (curated_row,) = job.read().collect()
    assert curated_row.transaction_date.day == 3
    assert (
        curated_row.run_at.strftime("transactions_%Y%m%d_%H%M%S")
        == snapshots.list_snapshots(spark, processed_dir)[1]
    )
