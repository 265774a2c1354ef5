"""Type 2 slowly changing dimensions (SCD2), built from one snapshot row per key and run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_unchanged_rows(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first row and every row whose `tracked_cols` differ from the previous row.

    Each key has at most one row per `run_at`, so window size is bounded by the number of runs.
    """
    packed = snapshots.select(key, F.struct(*tracked_cols).alias("values"), "run_at")
    previous_values = F.lag("values").over(Window.partitionBy(key).orderBy("run_at"))
    flagged = packed.withColumn("changed", ~F.col("values").eqNullSafe(previous_values))
    return flagged.filter("changed").select(key, "values.*", "run_at")


def versions(snapshots: DataFrame, key: str, tracked_cols: Sequence[str]) -> DataFrame:
    """Return one row per key and version of `tracked_cols`, with its version number and validity interval."""
    key_window = Window.partitionBy(key).orderBy("run_at")
    return drop_unchanged_rows(snapshots, key, tracked_cols).select(
        key,
        F.row_number().over(key_window).cast("long").alias("version_no"),
        *tracked_cols,
        F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(key_window).alias("valid_to"),
    )
