"""Customer behaviour metrics over the full curated history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between, month_key, month_start
from tallyhouse.operators.ordering import (
    SEQUENCE_COLUMN,
    sort_with_sequence,
    with_preceding_count,
    with_last_preceding_value,
)
from tallyhouse.plans.curated import has_status, latest_date
from tallyhouse.schema import APPROVED, BOOKING_ORDER, PENDING, REJECTED, STATUSES
from tallyhouse.session import checkpoint

_DECISION_COLUMNS = (
    "customer_id",
    *BOOKING_ORDER,
    "transaction_amount",
    "transaction_status",
)


def customer_summary(curated: DataFrame) -> DataFrame:
    """Build one lifetime profile per customer: activity, approved volume, rejection rate and recency."""
    name_sort_key = F.when(F.col("customer_name").isNotNull(), F.struct(*BOOKING_ORDER))
    approved_count, rejected_count = (
        F.count_if(has_status(status)) for status in (APPROVED, REJECTED)
    )
    profiles = checkpoint(
        curated.groupBy("customer_id").agg(
            F.max_by("customer_name", name_sort_key).alias("customer_name"),
            *(F.count_if(has_status(status)).alias(status) for status in STATUSES),
            F.sum(
                F.when(has_status(APPROVED), F.col("transaction_amount")).otherwise(0.0)
            ).alias("approved_amount"),
            F.try_divide(rejected_count, approved_count + rejected_count).alias(
                "rejection_rate"
            ),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    return profiles.withColumn(
        "idle_days", days_between("last_date", latest_date(profiles, "last_date"))
    )


def cohort_retention(curated: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by the month of each customer's first approved trade."""
    monthly_activity = (
        curated.filter(has_status(APPROVED))
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("transaction_amount").alias("amount"))
        .withColumn("opened", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_activity = monthly_activity.groupBy("opened", "month").agg(
        F.count("*").alias("active_customers"), F.sum("amount").alias("amount")
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("opened"))
    return cohort_activity.select(
        month_key("opened").alias("cohort"),
        F.months_between("month", "opened").cast("long").alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "amount",
    )


def rejection_streaks(curated: DataFrame, min_length: int = 3) -> DataFrame:
    """Find consecutive rejections per customer. Only an approval ends a streak; pending rows are ignored."""
    decisions = sort_with_sequence(
        curated.filter(~has_status(PENDING)),
        ["customer_id", *BOOKING_ORDER],
        _DECISION_COLUMNS,
    )
    # Gaps and islands: a streak and the approval that ends it share the same count of preceding approvals.
    grouped = with_preceding_count(
        decisions, "approvals", has_status(APPROVED)
    ).groupBy("approvals", "customer_id")
    is_rejected = has_status(REJECTED)
    streaks = grouped.agg(
        F.min_by("transaction_id", SEQUENCE_COLUMN).alias("first_transaction_id"),
        F.min("transaction_date").alias("start_date"),
        F.max(F.when(is_rejected, F.col("transaction_date"))).alias("end_date"),
        F.count_if(is_rejected).alias("rejections"),
        F.sum(F.when(is_rejected, F.col("transaction_amount"))).alias("amount"),
        F.bool_and(is_rejected).alias("still_open"),
    )
    return streaks.filter(F.col("rejections") >= min_length).drop("approvals")


def match_rejections_to_retries(curated: DataFrame, within_days: int = 7) -> DataFrame:
    """Match each rejection to the next approval with the same customer, type and amount within `within_days`, if any.

    This forward as-of join is implemented as a single reverse scan, avoiding a many-to-many join of identical attempts.
    """
    match_keys = ("transaction_amount", "customer_id", "transaction_type")
    sort_order = [*match_keys, *map(F.desc, BOOKING_ORDER)]
    decisions = sort_with_sequence(
        curated.filter(~has_status(PENDING)),
        sort_order,
        [*_DECISION_COLUMNS, "transaction_type"],
    )
    approval = F.struct(F.struct(*match_keys).alias("attempt"), *BOOKING_ORDER)
    rejections = with_last_preceding_value(
        decisions, "next", has_status(APPROVED), approval
    ).filter(has_status(REJECTED))

    days_to_retry = days_between("transaction_date", "next.transaction_date")
    is_retry = (F.col("next.attempt") == F.struct(*match_keys)) & (
        days_to_retry <= within_days
    )
    return rejections.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "transaction_amount",
        F.when(is_retry, F.col("next.transaction_id")).alias("retry_id"),
        F.when(is_retry, days_to_retry).alias("days_to_retry"),
    )
