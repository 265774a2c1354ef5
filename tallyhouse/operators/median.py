"""Exact medians computed without loading an entire group into memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import sort_with_sequence, with_row_number


def daily_median(df: DataFrame, day_col: str, value_col: str, row_id: str) -> DataFrame:
    """Return the exact `median` of `value_col` per day, averaging the two middle values for even counts.

    Spark's `median` merges all values of a group in one task. This instead numbers the rows in one global sort and
    broadcast joins each day's midpoint back to them. The broadcast is bounded by the number of days.
    """
    numbered = with_row_number(
        sort_with_sequence(df, [day_col, value_col, row_id], keep=[day_col, value_col]),
        "row_no",
    )
    midpoints = numbered.groupBy(day_col).agg(
        ((F.min("row_no") + F.max("row_no")) / 2).alias("middle")
    )
    median_rows = numbered.join(F.broadcast(midpoints), day_col).filter(
        F.abs(F.col("row_no") - F.col("middle")) < 1
    )
    return median_rows.groupBy(day_col).agg(F.avg(value_col).alias("median"))
