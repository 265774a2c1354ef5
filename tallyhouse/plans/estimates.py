"""Fast approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_key, month_start, month_sequence
from tallyhouse.plans.cleaning import parse_field
from tallyhouse.plans.curated import has_status
from tallyhouse.schema import APPROVED

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The quantile rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error in frequent-item counts is at most 0.025% of the total record count.
MAX_ITEMS_TRACKED = 10_000
SKETCH_MERGE_PARTITIONS = 256


def estimate_active_customers(snapshot_rows: DataFrame) -> DataFrame:
    """Estimate distinct customers with an approved row, per month and per rolling three-month window.

    Duplicates don't affect a distinct count, so the snapshots need no deduplication and no input rows are shuffled.
    """
    # Hash the ids because sketches ignore the empty string, which is a valid id.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION)
    by_month = snapshot_rows.filter(has_status(APPROVED)).groupBy(
        month_start("transaction_date").alias("month")
    )
    period_sketches = by_month.agg(sketch.alias("sketch")).withColumn(
        "period", F.explode(month_sequence("month", 3))
    )
    monthly_estimate = F.when(
        F.col("period") == F.col("month"), F.hll_sketch_estimate("sketch")
    )
    estimates = period_sketches.groupBy(month_key("period").alias("mes")).agg(
        F.max(monthly_estimate).alias("customers_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_3m"),
    )
    return estimates.filter(F.col("customers_month").isNotNull())


def estimate_amount_quantiles(curated: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts per month and status."""
    quantiles = F.percentile_approx(
        "transaction_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return curated.groupBy(
        month_key("transaction_date").alias("mes"), "transaction_status"
    ).agg(
        F.count("*").alias("total"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(
    headers: DataFrame, min_share: float = 0.005, margin: float = 0.0005
) -> DataFrame:
    """Find customers that account for at least `min_share` of a delivery's header records.

    The threshold is lowered by `margin`, which exceeds the sketch's error bound, to avoid false negatives.
    Sketches are merged in two stages so that no single task receives one from every input split.
    """
    customer_ids = headers.select(
        parse_field("customer_id", F.col("customer_id")).alias("customer_id")
    ).dropna()
    partial_sketches = (
        customer_ids.withColumn(
            "merger", F.spark_partition_id() % SKETCH_MERGE_PARTITIONS
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(customer_id, {MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_ITEMS_TRACKED})").alias("sketch"),
        F.sum("records").alias("total_records"),
    )
    threshold = min_share - margin
    candidates = merged_sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})")),
        "total_records",
    )
    return candidates.filter(
        F.col("count") >= threshold * F.col("total_records")
    ).select(
        F.col("item").alias("customer_id"),
        F.col("count").alias("estimated_records"),
        "total_records",
    )
