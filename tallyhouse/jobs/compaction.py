"""Compact overlapping snapshots, retaining only current and previously curated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.plans.curated import deduplicate_transactions
from tallyhouse.plans.history import rows_that_ever_counted
from tallyhouse.schema import SNAPSHOT_SCHEMA
from tallyhouse.sources import snapshots

_TABLE_SCHEMA = StructType([*SNAPSHOT_SCHEMA, StructField("mes", StringType())])


class CompactionError(RuntimeError):
    """Raised when compaction would change the curated table."""


def compact_snapshots(spark: SparkSession, processed_folder: str) -> DataFrame:
    """Replace the snapshots with one month-partitioned table of current and previously curated rows, and return it.

    Readers, views and streams switch to it once the staged files are verified to produce the same curated rows as
    the originals. Runs can still be withdrawn, latest first, and snapshots that arrive concurrently are unaffected.
    """
    snapshots.validate_folder(spark, processed_folder)
    snapshots_by_entry = snapshots.list_snapshots_by_entry(spark, processed_folder)
    snapshot_df = snapshots.read_paths(
        spark, [f"{processed_folder}/{entry}" for entry in snapshots_by_entry]
    )
    snapshot_names = sorted(
        {
            name
            for entry_snapshots in snapshots_by_entry.values()
            for name in entry_snapshots
        }
    )
    staging_path = snapshots.stage_compacted(
        rows_that_ever_counted(snapshot_df), snapshot_names, processed_folder
    )
    _check_same_curated_rows(snapshot_df, snapshots.read_paths(spark, [staging_path]))
    compacted_path = snapshots.commit_compacted(
        spark, staging_path, processed_folder, list(snapshots_by_entry)
    )
    return spark.read.schema(_TABLE_SCHEMA).parquet(compacted_path)


def _check_same_curated_rows(original_df: DataFrame, compacted_df: DataFrame) -> None:
    """Raise CompactionError if any deduplicated transaction differs. Rows are hashed first to reduce shuffle size."""
    before_df, after_df = (
        deduplicate_transactions(
            df.withColumn(hash_col, F.xxhash64(*original_df.columns))
        ).select("transaction_id", hash_col)
        for df, hash_col in ((original_df, "before"), (compacted_df, "after"))
    )
    changed_df = before_df.join(after_df, "transaction_id", "full").filter(
        ~F.col("before").eqNullSafe(F.col("after"))
    )
    changed_count, example_id = changed_df.select(
        F.count("*"), F.min("transaction_id")
    ).first()
    if changed_count:
        raise CompactionError(
            f"Compacting would change {changed_count} transactions, such as {example_id}"
        )
