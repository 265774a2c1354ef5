"""Top-N row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key according to `order_by`, numbered from 1 in the `rank` column.

    Spark plans this pattern as a window group limit before and after the shuffle, so each task emits at most `n`
    rows per key and a hot key can't overload a single partition.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= n).withColumn(rank, F.col(rank).cast("long"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. `dropDuplicates` would keep an arbitrary row."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
