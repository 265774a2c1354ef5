"""Bulk-load landed deliveries, processing each independently. A failed delivery is reported without blocking others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import first_per_key
from tallyhouse.plans.cleaning import clean_transactions
from tallyhouse.plans.curated import total_value
from tallyhouse.schema import CLEAN_COLUMNS
from tallyhouse.session import repartition_for_parallelism, work_folder
from tallyhouse.sources import landed
from tallyhouse.sources.folders import write_table
from tallyhouse.sources.versioned import replace_table, replace_tables


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate all files once and persist the results, so cleaning and reporting read only the files they need."""
    inspected = landed.inspect_files(
        repartition_for_parallelism(deliveries, "delivery_id")
    )
    return write_table(inspected, work_folder(deliveries.sparkSession, "inspected"))


def clean_rows(inspected: DataFrame) -> DataFrame:
    """Return the clean transactions of every valid delivery, with its `delivery_id` and `landed_at`."""
    return clean_transactions(
        landed.extract_loadable_records(inspected), scope=["delivery_id"]
    )


def failures(inspected: DataFrame) -> DataFrame:
    """Return the deliveries that failed validation, with their error messages."""
    failed_df = inspected.filter(F.col("problem").isNotNull())
    return failed_df.select(
        "delivery_id", "landed_at", F.col("problem").alias("message")
    )


def load_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write the clean rows of all valid deliveries to `folder` and return one run report per delivery."""
    inspected = validate_deliveries(deliveries)
    clean_df = replace_table(clean_rows(inspected), folder)
    counts_df = clean_df.groupBy("delivery_id").count()

    is_valid = F.col("problem").isNull()
    reports_df = inspected.select(
        "delivery_id",
        F.when(is_valid, "success").otherwise("error").alias("status"),
        F.when(is_valid, landed.header_count()).alias("raw_records"),
        "problem",
    )
    clean_count = F.when(is_valid, F.zeroifnull("count"))
    return reports_df.join(counts_df, "delivery_id", "left").select(
        "delivery_id",
        "status",
        "raw_records",
        clean_count.alias("clean_records"),
        (F.col("raw_records") - clean_count).alias("removed_records"),
        F.col("problem").alias("message"),
    )


def backfill(deliveries: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Rebuild the `curated` table from an archive of deliveries and record invalid deliveries in a `failed` table.

    Both tables are published together as a new version, so a retry can't create duplicate rows.
    """
    inspected = validate_deliveries(deliveries)
    dedup_order = ["transaction_date", "landed_at", "delivery_id"]
    deduplicated_df = first_per_key(
        clean_rows(inspected), ["transaction_id"], dedup_order
    )
    tables = {
        "curated": deduplicated_df.select(*CLEAN_COLUMNS, total_value(), "delivery_id"),
        "failed": failures(inspected),
    }
    return replace_tables(deliveries.sparkSession, tables, folder)
