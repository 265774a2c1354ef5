"""Queries that deduplicate snapshots into tables with one row per transaction."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import catalog, compaction, retention
from tallyhouse.jobs.curated_store import CuratedTable, LatestTable
from tallyhouse.plans.cleaning import clean_transactions
from tallyhouse.plans.curated import deduplicate_transactions, curate, total_value
from tallyhouse.queries import inputs
from tallyhouse.schema import CLEAN_COLUMNS
from tallyhouse.session import work_folder
from tallyhouse.sources import snapshots
from tallyhouse.sources.tables import read_raw_delivery, read_snapshot_rows


def curated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a folder of all snapshots to one row per transaction and publish it as `v_transactions`."""
    snapshot_rows = snapshots.read_snapshots(
        spark, _prepare_processed_folder(spark, data_dir)
    )
    return catalog.register_temp_view(curate(snapshot_rows), catalog.CURATED_VIEW)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the SQL layer over a folder of all snapshots, and describe each published view."""
    catalog.create_namespace(spark, location=work_folder(spark, "namespace"))
    catalog.publish_views(spark, _prepare_processed_folder(spark, data_dir))
    return catalog.describe_views(spark)


def rollback_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest snapshot and return the curated table as of the previous run."""
    folder = _prepare_processed_folder(spark, data_dir)
    snapshots.withdraw_snapshot(spark, folder)
    return deduplicate_transactions(snapshots.read_snapshots(spark, folder)).select(
        *CLEAN_COLUMNS, total_value(), "run_at"
    )


def merge_delivery_into_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table from history, merge in the bulk delivery and return each row with its merge action."""
    table = CuratedTable(spark, work_folder(spark, "curated"))
    table.merge_runs(read_snapshot_rows(spark, data_dir))
    version = table.merge_delivery(
        clean_transactions(read_raw_delivery(spark, data_dir))
    )
    return table.read_with_actions(version).select(
        *CLEAN_COLUMNS, total_value(), "merge_action"
    )


def upsert_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each transaction's latest record as of the second-to-last run, then upsert the latest run."""
    table = LatestTable(spark, work_folder(spark, "latest"))
    for batch in inputs.split_latest_run(read_snapshot_rows(spark, data_dir)):
        table.upsert(batch)
    return table.read()


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshots into one table, keeping only the rows that the curated view or a rollback may need."""
    return compaction.compact_snapshots(
        spark, _prepare_processed_folder(spark, data_dir)
    )


def erase_idle_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the names and emails of customers inactive for a year from a folder of all snapshots, and read it back."""
    folder = _prepare_processed_folder(spark, data_dir)
    retention.erase_inactive_contacts(spark, folder, work_folder(spark, "discarded"))
    return snapshots.read_snapshots(spark, folder)


def _prepare_processed_folder(spark: SparkSession, data_dir: str) -> str:
    folder = work_folder(spark, "processed")
    snapshots.import_history(read_snapshot_rows(spark, data_dir), folder)
    return folder
