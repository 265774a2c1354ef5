"""Queries that track changes to transactions, customers and reports across runs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import history
from tallyhouse.session import work_folder
from tallyhouse.sources.tables import read_snapshot_rows
from tallyhouse.sources.versioned import replace_table


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each snapshot's contents, first-seen transactions and contribution to the curated table."""
    return history.snapshot_inventory(read_snapshot_rows(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the previous one."""
    return history.snapshot_diff(read_snapshot_rows(spark, data_dir))


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit history of every transaction and return it."""
    versions = history.transaction_versions(read_snapshot_rows(spark, data_dir))
    return replace_table(versions, work_folder(spark, "versions"))


def hidden_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose latest values differ from those in the curated table."""
    return history.find_unapplied_corrections(read_snapshot_rows(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise status transitions per month, including the time spent in the previous status."""
    return history.status_transitions(read_snapshot_rows(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from transaction date to first snapshot for each month's transactions."""
    return history.late_arrivals(read_snapshot_rows(spark, data_dir))


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that each run made to the monthly approvals report."""
    return history.monthly_restatements(read_snapshot_rows(spark, data_dir))


def customer_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name and email history."""
    return history.contact_history(read_snapshot_rows(spark, data_dir))


def pending_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the backlog of pending transactions by age."""
    return history.pending_ageing(read_snapshot_rows(spark, data_dir))
