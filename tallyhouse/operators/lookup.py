"""A many-to-one join that salts hot keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ONE_IN = 500
ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS = 65_536
# Any key beyond this limit holds less than a quarter of a partition's rows, so it is joined unsalted.
HOT_KEYS_PER_PARTITION = 4


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> dict[int, int]:
    """Return estimated row counts by key hash for keys too large for one salt bucket, including null keys.

    Sampling uses a filter on the `row_id` columns, which Catalyst pushes down as close to the scan as possible.
    """
    sample = df.filter(F.pmod(F.xxhash64(*row_id), SAMPLE_ONE_IN) == 0)
    key_counts = sample.groupBy(F.xxhash64(*keys)).agg(
        (F.count("*") * SAMPLE_ONE_IN).alias("size")
    )
    max_hot_keys = HOT_KEYS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return dict(
        key_counts.filter(F.col("size") > ROWS_PER_SLICE)
        .orderBy(F.desc("size"))
        .take(max_hot_keys)
    )


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Left or inner join `df` to a lookup `table` with one row per key. Join key types must match.

    The rows of each hot key are distributed over as many salt buckets as needed by hashing `spread_by`, a column
    that distinguishes them, and the lookup row is replicated per bucket. Adaptive query execution can't handle this
    skew when `table` comes directly from an aggregation on the key. Pass `hot` if the hot keys can be found more
    cheaply than by sampling `df`; it affects only performance, never the result.
    """
    hot = find_hot_keys(df, keys, [spread_by]) if hot is None else hot
    if not hot:
        return df.join(table, list(keys), how)

    # Allocate several times more salt buckets than needed, since some will hash to the same partition.
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, row_count in hot.items():
        hashes_by_bucket_count[
            min(8 << (row_count // ROWS_PER_SLICE).bit_length(), MAX_SALT_BUCKETS)
        ].append(key_hash)
    bucket_counts = (
        F.when(F.xxhash64(*keys).isin(hashes), count)
        for count, hashes in hashes_by_bucket_count.items()
    )
    num_buckets = F.coalesce(*bucket_counts, F.lit(1)).cast("long")
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated = table.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")
