"""Counts and sums of positive amounts with support for retracting rows.

Subtracting from a floating-point running sum is unsafe: retracting an infinity yields NaN, and retracting 1e30
loses the smaller amounts that were summed with it. A tally instead stores one exact decimal per magnitude
bucket, so retractions are exact. Typical monetary amounts all fall in a single bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_finite

_EXACT_DECIMAL_TYPE = "decimal(38, 17)"
TALLY_FIELDS = f"magnitude int, entries long, scaled_sum {_EXACT_DECIMAL_TYPE}"

# Bucket 0 covers 2**-7 to 2**25, and every other bucket is scaled into that range by a power of 2**32.
# Infinity is stored as 1 in a bucket high enough that rescaling overflows back to infinity.
_MAGNITUDE_BUCKET_BITS = 32
_MIN_SCALED_EXPONENT = -7
_INFINITE_MAGNITUDE = 33
_SUM_COLUMNS = ("entries", "scaled_sum")


def to_signed_tallies(
    df: DataFrame, keys: Sequence[Column | str], amount_col: str, sign: Column
) -> DataFrame:
    """Convert each input row to a tally row: an addition where `sign` is 1, or a retraction where it is -1."""
    finite = is_finite(F.col(amount_col))
    finite_bucket = F.floor(
        (F.log2(amount_col) - _MIN_SCALED_EXPONENT) / _MAGNITUDE_BUCKET_BITS
    )
    magnitude = F.when(finite, finite_bucket).otherwise(_INFINITE_MAGNITUDE).cast("int")
    scaled = F.when(finite, _rescale(F.col(amount_col), -magnitude)).otherwise(1.0)
    return df.select(
        *keys,
        magnitude.alias("magnitude"),
        sign.cast("long").alias("entries"),
        (scaled * sign).cast(_EXACT_DECIMAL_TYPE).alias("scaled_sum"),
    )


def merge_tallies(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum tallies by key and magnitude bucket, dropping empty buckets."""
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return tallies.groupBy(*keys, "magnitude").agg(*sums).filter(F.col("entries") != 0)


def accumulate_tallies(tallies: DataFrame, key: str, order_col: str) -> DataFrame:
    """Compute cumulative tallies for all of a key's magnitude buckets at each of its `order_col` values.

    Expects one row per key, `order_col` value and bucket. Other columns are preserved on their original rows
    and are null on rows added to forward-fill a bucket.
    """
    value_cols = [
        name for name in tallies.columns if name not in (key, order_col, "magnitude")
    ]
    with_buckets = tallies.withColumn(
        "classes", F.collect_set("magnitude").over(Window.partitionBy(key))
    )
    is_source_bucket = F.col("magnitude") == F.col("class")
    dense = (
        with_buckets.withColumn("class", F.explode("classes"))
        .groupBy(key, order_col, "class")
        .agg(
            *(
                F.max(F.when(is_source_bucket, F.col(name))).alias(name)
                for name in value_cols
            )
        )
        .withColumnRenamed("class", "magnitude")
    )
    cumulative_window = Window.partitionBy(key, "magnitude").orderBy(order_col)
    return dense.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _SUM_COLUMNS}
    )


def total_count() -> Column:
    """Return an aggregate expression for the total row count of merged tallies."""
    return F.sum("entries")


def total_amount() -> Column:
    """Return an aggregate expression for the total amount of merged tallies."""
    return F.sum(_rescale(F.col("scaled_sum").cast("double"), F.col("magnitude")))


def _rescale(value: Column, magnitude: Column) -> Column:
    """Scale `value` in two steps, since the full factor for the most extreme buckets doesn't fit in a double."""
    sqrt_factor = F.pow(2.0, magnitude * (_MAGNITUDE_BUCKET_BITS // 2))
    return value * sqrt_factor * sqrt_factor
