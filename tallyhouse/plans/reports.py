"""Business reports on curated transactions: approvals, top customers and rejections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_key, month_start, month_sequence
from tallyhouse.operators.ordering import sort_with_sequence, with_row_number
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.plans.curated import has_status, latest_date
from tallyhouse.schema import APPROVED, REJECTED
from tallyhouse.session import checkpoint

VOLUME_MONTHS = 3
REJECTION_MONTHS = 12
CUSTOMER_KEYS = ("customer_id", "customer_name")


def approved_by_month(curated: DataFrame) -> DataFrame:
    """Return the count and total amount of approved transactions per month, omitting months with none."""
    return (
        curated.filter(has_status(APPROVED))
        .groupBy(month_key("transaction_date").alias("mes"))
        .agg(
            F.count("*").alias("total_aprovadas"),
            F.sum("transaction_amount").alias("valor_total"),
        )
    )


def customer_volumes(curated: DataFrame, months: int = VOLUME_MONTHS) -> DataFrame:
    """Return approved count and volume per customer id and name over the last `months` months of data, inclusive."""
    is_recent = F.col("transaction_date") >= F.add_months(latest_date(curated), -months)
    return (
        curated.filter(has_status(APPROVED) & is_recent)
        .groupBy(*CUSTOMER_KEYS)
        .agg(*_volume_aggregates())
    )


def top_customer(volumes: DataFrame) -> DataFrame:
    """Return the row of `customer_volumes` with the largest volume."""
    return volumes.orderBy(_volume_desc(), *CUSTOMER_KEYS).limit(1)


def customer_ranking(volumes: DataFrame) -> DataFrame:
    """Rank the rows of `customer_volumes` by descending volume, starting at 1 with no ties."""
    ranked = with_row_number(
        sort_with_sequence(volumes, [_volume_desc(), *CUSTOMER_KEYS]), "rank"
    )
    return ranked.select("rank", *volumes.columns)


def rolling_top_customers(
    curated: DataFrame, months: int = VOLUME_MONTHS, top_n: int = 10
) -> DataFrame:
    """Return the top customers by volume for the trailing period ending on each month's latest transaction date."""
    periods = _trailing_periods(curated, months)
    approved = curated.filter(has_status(APPROVED))
    volumes = (
        _join_to_periods(approved, periods, months)
        .groupBy("month", "customer_id")
        .agg(*_volume_aggregates())
    )
    top_customers = top_n_per_key(
        volumes, ["month"], [_volume_desc(), "customer_id"], top_n
    )
    return top_customers.select(
        month_key("month").alias("mes"),
        "rank",
        "customer_id",
        "total_transacoes",
        "volume_total",
    )


def mean_monthly_rejections(
    curated: DataFrame, months: int = REJECTION_MONTHS
) -> DataFrame:
    """Return one row with mean monthly rejections over the last `months` months of data, excluding months with none."""
    # One row per day is small enough for a global window, which avoids a second scan to find the latest date.
    first_day = F.add_months(
        F.max("transaction_date").over(Window.partitionBy()), -months
    )
    daily_counts = _daily_rejections(curated).withColumn("first_day", first_day)
    rejection_days = daily_counts.filter(
        (F.col("transaction_date") >= F.col("first_day")) & (F.col("rejections") > 0)
    )
    return rejection_days.agg(*_rejection_aggregates()).select(_rejection_mean())


def rolling_rejection_mean(
    curated: DataFrame, months: int = REJECTION_MONTHS
) -> DataFrame:
    """Compute `mean_monthly_rejections` as of each month's latest transaction date."""
    daily_counts = checkpoint(_daily_rejections(curated))
    periods = _trailing_periods(daily_counts, months)
    rejection_days = _join_to_periods(
        daily_counts.filter(F.col("rejections") > 0), periods, months
    )
    totals = periods.join(
        rejection_days.groupBy("month").agg(*_rejection_aggregates()), "month", "left"
    ).fillna(0)
    return totals.select(
        month_key("month").alias("mes"),
        "anchor_date",
        "rejections",
        "months_counted",
        _rejection_mean(),
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_transacoes"),
        F.sum("transaction_amount").alias("volume_total"),
    ]


def _volume_desc() -> Column:
    """Sort by descending volume, rounded to cents so that floating-point summation order can't affect the ranking."""
    return F.round("volume_total", 2).desc()


def _daily_rejections(curated: DataFrame) -> DataFrame:
    return curated.groupBy("transaction_date").agg(
        F.count_if(has_status(REJECTED)).alias("rejections")
    )


def _rejection_aggregates() -> list[Column]:
    month_count = F.count_distinct(month_start("transaction_date"))
    return [
        F.sum("rejections").alias("rejections"),
        month_count.alias("months_counted"),
    ]


def _rejection_mean() -> Column:
    return F.round(F.try_divide("rejections", "months_counted"), 2).alias(
        "media_rejeicoes_por_mes"
    )


def _trailing_periods(df: DataFrame, months: int) -> DataFrame:
    """Build a trailing period ending on each month's latest date. The result is small: one row per month with data."""
    by_month = df.groupBy(month_start("transaction_date").alias("month"))
    anchor_dates = by_month.agg(F.max("transaction_date").alias("anchor_date"))
    return anchor_dates.withColumn("first_day", F.add_months("anchor_date", -months))


def _join_to_periods(df: DataFrame, periods: DataFrame, months: int) -> DataFrame:
    """Join each row to every period containing its date, using an equi-join on the few candidate months."""
    candidates = df.withColumn(
        "month", F.explode(month_sequence("transaction_date", months + 1))
    )
    in_period = F.col("transaction_date").between(
        F.col("first_day"), F.col("anchor_date")
    )
    return candidates.join(F.broadcast(periods), "month").filter(in_period)
