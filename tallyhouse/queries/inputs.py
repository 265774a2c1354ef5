"""Derived input tables shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import ledger
from tallyhouse.plans.curated import curate
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import read_snapshot_rows

# The default range of the dashboard's date filter.
RANGE_START = date(2024, 2, 29)
RANGE_END = date(2024, 8, 15)

VOLUME_COLUMNS = (
    "customer_id",
    "customer_name",
    "transaction_date",
    "transaction_status",
    "transaction_amount",
)


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate(read_snapshot_rows(spark, data_dir))


def checkpoint_curated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Checkpoint the selected curated columns to avoid deduplicating the snapshots repeatedly in one plan."""
    return checkpoint(curated(spark, data_dir).select(*columns))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.approved_trades(curated(spark, data_dir))


def read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.extract_movements(read_snapshot_rows(spark, data_dir))


def split_latest_run(snapshot_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshot rows into two DataFrames: all earlier runs, and the latest run."""
    latest_run_at = snapshot_rows.select(F.max("run_at")).scalar()
    return snapshot_rows.filter(F.col("run_at") < latest_run_at), snapshot_rows.filter(
        F.col("run_at") == latest_run_at
    )
