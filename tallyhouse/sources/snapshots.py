"""Read and write the processed folder, which holds one Parquet snapshot per run, named by its UTC timestamp.

    processed/snapshot=transactions_20240101_120000/part-*.parquet    written by the load job
    processed/transactions_20230101_120000.parquet                    single-file snapshot, read in place
    processed/compacted=0/mes=2023-01/part-*.parquet                  older runs, after compaction

Readers see all of these as one table. Staged, withdrawn and superseded snapshots are stored in hidden subfolders.
"""

import time
import uuid
from contextlib import AbstractContextManager, suppress
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.dates import (
    SNAPSHOT_NAME_FORMAT,
    month_key,
    run_of_snapshot,
    snapshot_name,
)
from tallyhouse.operators.ordering import sort_by_day
from tallyhouse.schema import BOOKING_ORDER, CLEAN_COLUMNS, CLEAN_SCHEMA
from tallyhouse.session import default_settings
from tallyhouse.sources import folders
from tallyhouse.sources.versioned import empty_dataframe

SNAPSHOT = "snapshot"
COMPACTED = "compacted"
WITHDRAWN_FOLDER = "_withdrawn"
SUPERSEDED_FOLDER = "_superseded"
# In a compacted table: the column with each row's snapshot name, and the folder that lists all its runs.
COMPACTED_RUN_COLUMN = "compacted_run"
_RUNS = "_runs"

STOP_MESSAGE = "The run was stopped at transaction "

_PARQUET_SUFFIX = ".parquet"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_STORED_SCHEMA = StructType(
    [*CLEAN_SCHEMA, StructField(COMPACTED_RUN_COLUMN, StringType())]
)
_RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": f"*{_PARQUET_SUFFIX}",
}


class SnapshotError(ValueError):
    """Raised when a snapshot has an invalid name, can't be found or can't be withdrawn."""


def snapshot_path(folder: str, name: str) -> str:
    return f"{folder}/{SNAPSHOT}={name}"


def list_snapshots_by_entry(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map each visible file and subfolder to the names of the snapshots it contains."""
    snapshots = {}
    for entry in folders.children(spark, folder):
        if is_compacted(entry):
            snapshots[entry] = folders.children(spark, f"{folder}/{entry}/{_RUNS}")
        elif entry.startswith(f"{SNAPSHOT}=") or (
            entry.endswith(_PARQUET_SUFFIX) and entry[0] not in "_."
        ):
            snapshots[entry] = [
                _validate_snapshot_name(
                    entry.removeprefix(f"{SNAPSHOT}=").removesuffix(_PARQUET_SUFFIX),
                    folder,
                )
            ]
    return snapshots


def is_compacted(entry: str) -> bool:
    return entry.startswith(f"{COMPACTED}=")


def list_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of all visible snapshots, oldest first."""
    return sorted(
        {
            name
            for names in list_snapshots_by_entry(spark, folder).values()
            for name in names
        }
    )


def validate_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder is missing or holds a snapshot without a valid time in its name."""
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"The processed folder is missing: {folder}")
    list_snapshots_by_entry(spark, folder)


def stage_snapshot(
    clean_df: DataFrame,
    folder: str,
    fail_if: Column | None = None,
    day_counts: dict | None = None,
) -> str:
    """Write the rows in date order to a hidden staging folder and return its path.

    The write fails if any row matches `fail_if`. Passing per-day row counts as `day_counts` lets the sort skip
    sampling. Files are compressed with Zstandard unless the session configures a Parquet codec.
    """
    staging_path = folders.staging_path(folder)
    sorted_df = (
        sort_by_day(clean_df, *BOOKING_ORDER, day_counts)
        if day_counts
        else clean_df.orderBy(*BOOKING_ORDER)
    )
    if fail_if is not None:
        guard = F.when(
            fail_if, F.raise_error(F.concat(F.lit(STOP_MESSAGE), "transaction_id"))
        )
        sorted_df = sorted_df.withColumn(
            "transaction_id", guard.otherwise(F.col("transaction_id"))
        )
    sorted_df.write.parquet(
        staging_path, compression=clean_df.sparkSession.conf.get(_CODEC_SETTING, "zstd")
    )
    return staging_path


def commit_snapshot(spark: SparkSession, staging_path: str, folder: str) -> str:
    """Publish a staged snapshot under the current timestamp, retrying the next second on a name collision."""
    existing_names = list_snapshots(spark, folder) + list_snapshots(
        spark, f"{folder}/{WITHDRAWN_FOLDER}"
    )
    while True:
        now = datetime.now(UTC)
        name = now.strftime(SNAPSHOT_NAME_FORMAT)
        if name not in existing_names:
            with suppress(FileExistsError):
                folders.move(spark, staging_path, snapshot_path(folder, name))
                return snapshot_path(folder, name)
        time.sleep(1 - now.microsecond / 1e6)


def write_snapshot(clean_df: DataFrame, folder: str) -> str:
    """Stage and commit a new snapshot, and return its path."""
    return commit_snapshot(
        clean_df.sparkSession, stage_snapshot(clean_df, folder), folder
    )


def import_history(snapshot_rows: DataFrame, folder: str) -> None:
    """Backfill a new processed folder from a table of historical runs, with one snapshot per `run_at`."""
    partitioned = snapshot_rows.repartitionByRange("run_at", *BOOKING_ORDER)
    snapshots = partitioned.withColumn(SNAPSHOT, snapshot_name(F.col("run_at"))).drop(
        "run_at"
    )
    snapshots.sortWithinPartitions(SNAPSHOT, "transaction_date").write.partitionBy(
        SNAPSHOT
    ).parquet(folder)


def read_snapshots(
    spark: SparkSession, folder: str, *extra_columns: Column
) -> DataFrame:
    """Read all snapshots as one table of the ten clean columns, `run_at` and any `extra_columns`, e.g. `source_file()`.

    Other stored columns are omitted, and files that don't end in .parquet are ignored.
    """
    validate_folder(spark, folder)
    return read_paths(spark, [folder], *extra_columns)


def read_paths(
    spark: SparkSession, paths: list[str], *extra_columns: Column
) -> DataFrame:
    """Read the given files and subfolders with the same columns as `read_snapshots`."""
    with limit_listing_parallelism(spark):
        return (
            spark.read.schema(_STORED_SCHEMA)
            .parquet(*paths, **_RECURSIVE_READ_OPTIONS)
            .select(*CLEAN_COLUMNS, _run_at(), *extra_columns)
        )


def stream_snapshots(
    spark: SparkSession, folder: str, bytes_per_batch: int = 2**36
) -> DataFrame:
    """Stream the same rows as `read_snapshots`, picking up each snapshot as it is published."""
    reader = spark.readStream.schema(_STORED_SCHEMA).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(folder, **_RECURSIVE_READ_OPTIONS).select(
        *CLEAN_COLUMNS, _run_at()
    )


def snapshot_name_column() -> Column:
    """Return each row's snapshot name, for use in the `extra_columns` of `read_snapshots`."""
    return F.coalesce(COMPACTED_RUN_COLUMN, snapshot_name_from_path()).alias(SNAPSHOT)


def source_file() -> Column:
    """Return each row's source file name, for use in the `extra_columns` of `read_snapshots`."""
    return F.col("_metadata.file_name").alias("source_file")


def snapshot_name_from_path() -> Column:
    """Extract the last snapshot name from each row's file path."""
    prefix = "transactions_"
    timestamp = F.left(
        F.substring_index("_metadata.file_path", prefix, -1),
        F.lit(len("yyyyMMdd_HHmmss")),
    )
    return F.concat(F.lit(prefix), timestamp)


def write_schema_metadata(spark: SparkSession, folder: str) -> None:
    """Write Parquet's `_common_metadata` file if missing, so readers can infer the schema before the first run."""
    metadata_path = f"{folder}/_common_metadata"
    if not folders.exists(spark, metadata_path):
        staging_path = folders.staging_path(folder)
        empty_dataframe(spark, _STORED_SCHEMA).write.parquet(staging_path)
        (part_file,) = (
            name
            for name in folders.children(spark, staging_path)
            if name.endswith(_PARQUET_SUFFIX)
        )
        folders.move(spark, f"{staging_path}/{part_file}", metadata_path)


def stage_compacted(snapshot_rows: DataFrame, names: list[str], folder: str) -> str:
    """Stage the compacted rows of the named snapshots as one table partitioned by month, and return its path."""
    staging_path = folders.staging_path(folder)
    columns = {
        "mes": month_key("transaction_date"),
        COMPACTED_RUN_COLUMN: snapshot_name(F.col("run_at")),
    }
    # Range partitioning keeps a small month in one file and spreads a large one across many tasks.
    snapshot_rows.withColumns(columns).orderBy("mes", *BOOKING_ORDER).write.partitionBy(
        "mes"
    ).parquet(staging_path)
    for name in names:
        folders.create_folder(
            snapshot_rows.sparkSession, f"{staging_path}/{_RUNS}/{name}"
        )
    return staging_path


def commit_compacted(
    spark: SparkSession, staging_path: str, folder: str, superseded: list[str]
) -> str:
    """Publish a staged compacted table, archive the files and subfolders it supersedes, and return its path.

    Between the two steps, or after a failure there, readers may see duplicate rows. Curated rows are unaffected.
    """
    versions = [
        int(entry.partition("=")[2])
        for entry in list_snapshots_by_entry(spark, folder)
        if is_compacted(entry)
    ]
    path = f"{folder}/{COMPACTED}={max(versions, default=-1) + 1}"
    folders.move(spark, staging_path, path)
    archive_path = f"{folder}/{SUPERSEDED_FOLDER}/{uuid.uuid4().hex}"
    for entry in superseded:
        folders.move(spark, f"{folder}/{entry}", f"{archive_path}/{entry}")
    return path


def withdraw_snapshot(
    spark: SparkSession, folder: str, name: str | None = None
) -> str | None:
    """Hide a snapshot (the latest by default) by moving it to `_withdrawn`, and return its name.

    Only the latest run in a compacted table can be withdrawn, because later runs were deduplicated against
    earlier ones.
    """
    name = name or max(list_snapshots(spark, folder), default=None)
    if not name:
        return None
    snapshots_by_entry = _find_entries_with_snapshot(spark, folder, name)
    if any(name != max(names) for names in snapshots_by_entry.values()):
        raise SnapshotError(
            f"{name} is compacted with later snapshots; withdraw those first"
        )
    for entry in sorted(snapshots_by_entry, key=is_compacted):
        if is_compacted(entry):
            _split_latest_snapshot(spark, folder, entry, snapshots_by_entry[entry])
        else:
            folders.move(
                spark, f"{folder}/{entry}", f"{folder}/{WITHDRAWN_FOLDER}/{entry}"
            )
    return name


def restore_snapshot(spark: SparkSession, folder: str, name: str) -> None:
    """Make a withdrawn snapshot visible to readers again."""
    for entry in _find_entries_with_snapshot(
        spark, f"{folder}/{WITHDRAWN_FOLDER}", name
    ):
        folders.move(spark, f"{folder}/{WITHDRAWN_FOLDER}/{entry}", f"{folder}/{entry}")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to one task per core instead of one per snapshot."""
    cores = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def _find_entries_with_snapshot(
    spark: SparkSession, folder: str, name: str
) -> dict[str, list[str]]:
    matches = {
        entry: names
        for entry, names in list_snapshots_by_entry(spark, folder).items()
        if name in names
    }
    if not matches:
        raise SnapshotError(f"There is no snapshot {name} in {folder}")
    return matches


def _split_latest_snapshot(
    spark: SparkSession, folder: str, entry: str, names: list[str]
) -> None:
    *older, latest = names
    df = read_paths(spark, [f"{folder}/{entry}"])
    is_latest = snapshot_name(F.col("run_at")) == latest
    if latest not in list_snapshots(spark, f"{folder}/{WITHDRAWN_FOLDER}"):
        staging_path = stage_snapshot(df.filter(is_latest).drop("run_at"), folder)
        folders.move(
            spark, staging_path, snapshot_path(f"{folder}/{WITHDRAWN_FOLDER}", latest)
        )
    commit_compacted(
        spark, stage_compacted(df.filter(~is_latest), older, folder), folder, [entry]
    )


def _validate_snapshot_name(name: str, folder: str) -> str:
    with suppress(ValueError):
        if datetime.strptime(name, SNAPSHOT_NAME_FORMAT) and len(name) == len(
            f"{datetime.max:{SNAPSHOT_NAME_FORMAT}}"
        ):
            return name
    raise SnapshotError(
        f"The snapshot {name} in {folder} has no valid time in its name"
    )


def _run_at() -> Column:
    return run_of_snapshot(snapshot_name_column()).alias("run_at")
