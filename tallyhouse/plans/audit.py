"""Duplicate detection and stratified sampling for transaction audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_key
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.plans.curated import has_status
from tallyhouse.schema import APPROVED
from tallyhouse.session import checkpoint

_DUPLICATE_KEY_COLUMNS = (
    "transaction_amount",
    "customer_id",
    "transaction_date",
    "transaction_type",
    "qtty",
    "price",
)


def find_duplicate_submissions(curated: DataFrame) -> DataFrame:
    """Return approved transactions that duplicate another apart from the id. The smallest id is the original."""
    approved = checkpoint(
        curated.filter(has_status(APPROVED)).select(
            "transaction_id", *_DUPLICATE_KEY_COLUMNS
        )
    )
    groups = approved.groupBy(*_DUPLICATE_KEY_COLUMNS).agg(
        F.min("transaction_id").alias("original_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = groups.filter(F.col("group_size") > 1)
    matched = salted_lookup_join(
        approved,
        duplicate_groups,
        _DUPLICATE_KEY_COLUMNS,
        spread_by="transaction_id",
        how="inner",
    )
    return matched.filter(F.col("transaction_id") != F.col("original_id")).select(
        "transaction_id",
        "original_id",
        "customer_id",
        "transaction_date",
        "transaction_amount",
        "group_size",
    )


def stratified_sample(
    curated: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Randomly sample up to `sample_size` transactions per month and status, with inverse probability weights.

    Rows are selected in order of a seeded hash of their id, so the sample is deterministic for a given input.
    """
    stratum_cols = ["mes", "transaction_status"]
    with_month = curated.withColumn("mes", month_key("transaction_date"))
    hash_order = [F.xxhash64("transaction_id", F.lit(seed)), "transaction_id"]
    stratum_sizes = with_month.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sample = top_n_per_key(
        with_month, stratum_cols, hash_order, sample_size, rank="draw_no"
    ).join(F.broadcast(stratum_sizes), stratum_cols)
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sample.select(
        *stratum_cols,
        "draw_no",
        "transaction_id",
        "transaction_date",
        "transaction_amount",
        "stratum_size",
        weight.alias("weight"),
    )
