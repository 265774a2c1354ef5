"""Pre-load data quality checks for the bulk delivery."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import screening
from tallyhouse.plans import (
    cleaning,
    estimates,
    history,
    identity,
    name_matching,
    quality,
)
from tallyhouse.session import work_folder
from tallyhouse.sources.tables import read_raw_delivery, read_snapshot_rows, read_table
from tallyhouse.sources.versioned import replace_table


def quarantine_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headers dropped by the load to a quarantine folder and return each with its reason."""
    removed_df = quality.find_removed_headers(read_raw_delivery(spark, data_dir))
    return replace_table(removed_df, work_folder(spark, "quarantine")).select(
        "line_no", "transaction_id", "reason"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers dropped by each cleaning rule. The run report shows only the total."""
    return quality.cleaning_funnel(read_raw_delivery(spark, data_dir))


def delivery_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for each month of the approvals report that the load would change."""
    clean_df = cleaning.clean_trades(read_raw_delivery(spark, data_dir))
    return history.preview_load_impact(read_snapshot_rows(spark, data_dir), clean_df)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for missing, padded, distinct and invalid values."""
    return quality.profile_columns(read_raw_delivery(spark, data_dir))


def header_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction IDs that are duplicated or missing a header or detail record."""
    return quality.find_unreconciled_ids(read_raw_delivery(spark, data_dir))


def conflicting_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose duplicate headers have conflicting values."""
    return quality.find_conflicting_headers(read_table(spark, data_dir, "raw_headers"))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer master table, with one row per normalised ID."""
    master_df = quality.customer_master(read_table(spark, data_dir, "raw_customers"))
    return replace_table(master_df, work_folder(spark, "customers"))


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that have clean transactions but no customer record."""
    return quality.find_unknown_customers(read_raw_delivery(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are transitively linked by shared email addresses."""
    return identity.resolve_identity_groups(
        read_table(spark, data_dir, "raw_customers")
    )


def similar_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match customer records whose names differ in spelling, word order or accents."""
    return name_matching.match_similar_customers(
        read_table(spark, data_dir, "raw_customers")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that account for at least 0.5% of the header records."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "raw_headers"))


def approx_resent_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a probabilistic filter of the loaded IDs and flag incoming IDs that may already be loaded."""
    folder = work_folder(spark, "loaded-ids")
    screening.write_loaded_ids_filter(read_snapshot_rows(spark, data_dir), folder)
    return screening.flag_possibly_loaded_ids(
        read_table(spark, data_dir, "raw_headers"), folder
    )
