"""Enforce a retention period on personal data in the processed folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import run_of_snapshot
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.schema import BOOKING_ORDER, CONTACT_COLUMNS
from tallyhouse.session import checkpoint
from tallyhouse.sources import folders, snapshots

RETENTION_MONTHS = 12

# Fully written redacted snapshots are staged here until they replace the originals.
_STAGING_FOLDER = "_erased"


def erase_inactive_contacts(
    spark: SparkSession,
    processed_folder: str,
    discard_folder: str,
    retention_months: int = RETENTION_MONTHS,
) -> list[str]:
    """Erase inactive customers' names and emails from every snapshot and return the rewritten snapshot names.

    A customer is inactive if all their rows predate the latest run date minus `retention_months`. Other values, and
    snapshots with no such contact details, are left unchanged. Withdrawn snapshots are also redacted.

    The library never deletes data. Originals, superseded snapshots and files left by interrupted runs are moved to
    `discard_folder`, which must be on the same file system and which the caller must delete. No other job may use
    the processed folder concurrently. If interrupted, rerun this job; one snapshot may be missing until then.
    """
    snapshots.validate_folder(spark, processed_folder)
    processed_prefix, discard_prefix = (
        f"{folders.qualify_path(spark, path)}/"
        for path in (processed_folder, discard_folder)
    )
    if discard_prefix.startswith(processed_prefix):
        raise ValueError("The discard folder must lie outside the processed folder")
    snapshot_folders = (
        processed_folder,
        f"{processed_folder}/{snapshots.WITHDRAWN_FOLDER}",
    )
    snapshot_folders = [
        folder for folder in snapshot_folders if folders.exists(spark, folder)
    ]
    for folder in snapshot_folders:
        _commit_staged_snapshots(spark, folder, discard_folder)

    snapshot_names = snapshots.list_snapshots(
        spark, processed_folder
    ) or snapshots.list_snapshots(spark, snapshot_folders[-1])
    latest_run = run_of_snapshot(
        F.lit(max(snapshot_names, default=None)).cast("string")
    )
    within_retention = F.col("transaction_date") >= F.add_months(
        latest_run.cast("date"), -retention_months
    )
    rewritten = []
    for folder_count, folder in enumerate(snapshot_folders, 1):
        # Withdrawn rows count as customer activity only when redacting withdrawn snapshots.
        active_customers = (
            snapshots.read_paths(spark, snapshot_folders[:folder_count])
            .filter(within_retention)
            .select("customer_id")
            .distinct()
        )
        rewritten += _stage_redacted_snapshots(
            spark,
            folder,
            checkpoint(active_customers.withColumn("_active", F.lit(True))),
        )
        _commit_staged_snapshots(spark, folder, discard_folder)
        for stale_folder in (folders.STAGING_FOLDER, snapshots.SUPERSEDED_FOLDER):
            _move_to_discard_folder(spark, folder, stale_folder, discard_folder)
    return sorted(rewritten)


def _stage_redacted_snapshots(
    spark: SparkSession, folder: str, active_customers: DataFrame
) -> list[str]:
    """Stage redacted copies of snapshots with inactive customers' contact details and return the snapshot names."""
    has_contact = F.coalesce(*CONTACT_COLUMNS).isNotNull()
    contacts = snapshots.read_snapshots(
        spark, folder, snapshots.snapshot_name_column()
    ).filter(has_contact)
    inactive_customers = (
        contacts.select("customer_id", snapshots.SNAPSHOT)
        .distinct()
        .join(active_customers, "customer_id", "left_anti")
    )
    affected = {
        name
        for (name,) in inactive_customers.select(snapshots.SNAPSHOT)
        .distinct()
        .collect()
    }
    entries = {
        entry: names
        for entry, names in snapshots.list_snapshots_by_entry(spark, folder).items()
        if affected & set(names)
    }

    def redact_contacts(df: DataFrame) -> DataFrame:
        flagged_df = salted_lookup_join(
            df, active_customers, ["customer_id"], spread_by="transaction_id"
        )
        redacted_columns = {
            name: F.when(F.col("_active"), F.col(name)) for name in CONTACT_COLUMNS
        }
        return flagged_df.withColumns(redacted_columns).to(df.schema)

    staged_path = folders.staging_path(folder)
    uncompacted_paths = [
        f"{folder}/{entry}" for entry in entries if not snapshots.is_compacted(entry)
    ]
    if uncompacted_paths:
        with snapshots.limit_listing_parallelism(spark):
            stored_df = spark.read.parquet(
                *uncompacted_paths, mergeSchema=True, recursiveFileLookup=True
            )
        redacted_df = redact_contacts(
            stored_df.withColumn(
                snapshots.SNAPSHOT, snapshots.snapshot_name_from_path()
            )
        )
        redacted_df.orderBy(snapshots.SNAPSHOT, *BOOKING_ORDER).write.partitionBy(
            snapshots.SNAPSHOT
        ).parquet(staged_path)
    for entry in filter(snapshots.is_compacted, entries):
        redacted_df = redact_contacts(
            snapshots.read_paths(spark, [f"{folder}/{entry}"])
        )
        folders.move(
            spark,
            snapshots.stage_compacted(redacted_df, entries[entry], folder),
            f"{staged_path}/{entry}",
        )
    if entries:
        folders.move(spark, staged_path, f"{folder}/{_STAGING_FOLDER}")
    return list(affected)


def _commit_staged_snapshots(
    spark: SparkSession, folder: str, discard_folder: str
) -> None:
    """Replace each original snapshot, which may be a single file, with its staged copy. Idempotent."""
    for entry, names in snapshots.list_snapshots_by_entry(
        spark, f"{folder}/{_STAGING_FOLDER}"
    ).items():
        for original in (
            [entry] if snapshots.is_compacted(entry) else [entry, f"{names[0]}.parquet"]
        ):
            _move_to_discard_folder(spark, folder, original, discard_folder)
        folders.move(spark, f"{folder}/{_STAGING_FOLDER}/{entry}", f"{folder}/{entry}")
    _move_to_discard_folder(spark, folder, _STAGING_FOLDER, discard_folder)


def _move_to_discard_folder(
    spark: SparkSession, folder: str, entry: str, discard_folder: str
) -> None:
    if folders.exists(spark, f"{folder}/{entry}"):
        folders.move(
            spark, f"{folder}/{entry}", f"{discard_folder}/{uuid.uuid4().hex}-{entry}"
        )
