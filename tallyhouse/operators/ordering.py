"""Running calculations over a globally sorted table, without a global or per-key window over its rows.

`sort_with_sequence` splits the sorted rows into evenly sized blocks, one per shuffle partition. The other functions
compute within each block and combine the result with the aggregates of preceding blocks. Only those aggregates,
one row per block, are ever processed in a single task or broadcast.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint

BLOCK_COLUMN = "_block"
SEQUENCE_COLUMN = "_place"
MIN_ROWS_PER_PARTITION = 25_000


def sort_with_sequence(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Sort `df` and return the `keep` columns plus BLOCK_COLUMN and a monotonically increasing SEQUENCE_COLUMN.

    `order_by` must be unique per row so that any key can span blocks and task retries are deterministic.
    Block boundaries are sampled, so the result is checkpointed to give all consumers the same blocks.
    """
    index_cols = F.spark_partition_id().alias(
        BLOCK_COLUMN
    ), F.monotonically_increasing_id().alias(SEQUENCE_COLUMN)
    return checkpoint(df.orderBy(*order_by).select(*keep, *index_cols))


def count_rows_by_day(df: DataFrame, day: str) -> dict[int | None, int]:
    """Collect row counts keyed by days since the Unix epoch. The result size is bounded by the number of days."""
    return dict(df.groupBy(F.unix_date(day)).count().collect())


def sort_by_day(
    df: DataFrame, day: str, row_id: str, counts: dict[int | None, int]
) -> DataFrame:
    """Sort by `day` into evenly sized partitions, splitting large days by the hash of `row_id`.

    `counts` must come from `count_rows_by_day` on a table that covers every day in `df`. This avoids `orderBy`,
    which would evaluate the input twice because it first samples it for partition boundaries.
    """
    days = sorted(epoch_day for epoch_day in counts if epoch_day is not None)
    sizes = np.array([counts[epoch_day] for epoch_day in days], np.int64)
    total_rows = max(int(sizes.sum()), 1)
    spark = df.sparkSession
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_rows // MIN_ROWS_PER_PARTITION + 1,
    )
    day_ranges = pa.table(
        {
            "day": pa.array(days, pa.int32()),
            "first": np.cumsum(sizes) - sizes,
            "size": sizes,
        }
    )
    keyed = df.select(F.unix_date(day).alias("day"), F.struct("*").alias("row"))
    position = F.col("first") + F.pmod(F.xxhash64(F.col("row")[row_id]), F.col("size"))
    joined = keyed.join(F.broadcast(spark.createDataFrame(day_ranges)), "day", "left")
    blocks = joined.select(
        "row", (position / total_rows * num_partitions).cast("int").alias(BLOCK_COLUMN)
    )
    return (
        blocks.repartitionById(num_partitions, BLOCK_COLUMN)
        .select("row.*")
        .sortWithinPartitions(day, row_id)
    )


def with_row_number(sequenced: DataFrame, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, without reshuffling the rows."""
    blocks = sequenced.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("size"), F.max(SEQUENCE_COLUMN).alias("last_place")
    )
    offsets = blocks.select(
        BLOCK_COLUMN,
        (F.sum("size").over(Window.orderBy(BLOCK_COLUMN)) - F.col("last_place")).alias(
            name
        ),
    )
    return sequenced.join(F.broadcast(offsets), BLOCK_COLUMN).withColumn(
        name, F.col(SEQUENCE_COLUMN) + F.col(name)
    )


def with_preceding_count(
    sequenced: DataFrame, name: str, condition: Column
) -> DataFrame:
    """Add the count of preceding rows that satisfy `condition`."""
    return with_preceding_sum(sequenced, name, condition.cast("long"))


def with_preceding_sum(sequenced: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the sum of `value` over all preceding rows."""
    scanned = _scan(sequenced, value, F.sum)
    return scanned.withColumn(
        name, F.zeroifnull("_inside") + F.zeroifnull("_carried")
    ).drop("_inside", "_carried")


def with_last_preceding_value(
    sequenced: DataFrame, name: str, condition: Column, value: Column
) -> DataFrame:
    """Add the `value` of the last preceding row that satisfies `condition`, or null if there is none."""
    scanned = _scan(
        sequenced,
        F.when(condition, F.struct(SEQUENCE_COLUMN, value.alias("value"))),
        F.max,
    )
    return scanned.withColumn(name, F.coalesce("_inside", "_carried")["value"]).drop(
        "_inside", "_carried"
    )


def _scan(
    sequenced: DataFrame, value: Column, agg_func: Callable[[Column | str], Column]
) -> DataFrame:
    """Aggregate `value` over preceding rows in the block (`_inside`) and over all preceding blocks (`_carried`)."""
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_totals = sequenced.groupBy(BLOCK_COLUMN).agg(agg_func(value).alias("total"))
    block_prefixes = block_totals.select(
        BLOCK_COLUMN,
        agg_func("total").over(preceding.orderBy(BLOCK_COLUMN)).alias("_carried"),
    )

    # Assign one block per partition; hash partitioning would put several blocks in the same task.
    num_partitions = int(
        sequenced.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    local_prefix = agg_func(value).over(
        preceding.partitionBy(BLOCK_COLUMN).orderBy(SEQUENCE_COLUMN)
    )
    scanned = sequenced.repartitionById(num_partitions, BLOCK_COLUMN).withColumn(
        "_inside", local_prefix
    )
    return scanned.join(F.broadcast(block_prefixes), BLOCK_COLUMN)
