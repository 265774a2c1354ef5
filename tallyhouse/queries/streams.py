"""Queries that replay a stored table through a streaming job in batches, restarting the job between batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import CLEAN_COLUMNS
from tallyhouse.session import work_folder
from tallyhouse.sources.tables import read_raw_delivery, read_snapshot_rows, read_table
from tallyhouse.streaming.alerts import RejectionAlerts
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.curated import (
    CuratedStream,
    CustomerVolumes,
    InventoryPosition,
    MonthlyApprovals,
)
from tallyhouse.streaming.loading import DeliveryLoader, RecordMatcher
from tallyhouse.streaming.replay import replay_in_batches


def stream_load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries as they land and return all appended clean rows."""
    job = DeliveryLoader(spark, work_folder(spark, "stream"))
    loaded_df = replay_in_batches(
        job,
        read_table(spark, data_dir, "deliveries"),
        arrival=_to_epoch_seconds("landed_at"),
    )
    return loaded_df.select("delivery_id", *CLEAN_COLUMNS)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the header and detail streams and return the clean table."""
    delivery = read_raw_delivery(spark, data_dir)
    job = RecordMatcher(spark, work_folder(spark, "stream"), delivery.customers)
    return replay_in_batches(
        job, delivery.headers, delivery.details, arrival=F.col("line_no")
    )


def stream_curated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the curated table as snapshots arrive."""
    return _replay_snapshots(spark, data_dir, CuratedStream)


def stream_approved_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly approvals report as snapshots arrive."""
    return _replay_snapshots(spark, data_dir, MonthlyApprovals)


def stream_customer_volume_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the three-month customer volumes as snapshots arrive."""
    return _replay_snapshots(spark, data_dir, CustomerVolumes)


def stream_inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily closing position and average cost as snapshots arrive."""
    return _replay_snapshots(spark, data_dir, InventoryPosition)


def stream_rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a customer has three or more rejections in a week."""
    return _replay_snapshots(spark, data_dir, RejectionAlerts)


def _replay_snapshots(
    spark: SparkSession, data_dir: str, job: type[StreamJob]
) -> DataFrame:
    snapshots_df = read_snapshot_rows(spark, data_dir)
    return replay_in_batches(
        job(spark, work_folder(spark, "stream")),
        snapshots_df,
        arrival=_to_epoch_seconds("run_at"),
    )


def _to_epoch_seconds(timestamp_column: str) -> Column:
    return F.unix_seconds(F.col(timestamp_column).cast("timestamp"))
