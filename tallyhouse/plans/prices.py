"""Daily trade price statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.median import daily_median


def daily_price_summary(trades: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and quantity-weighted mean price for each day with approved trades."""
    return trades.groupBy("transaction_date").agg(
        F.count("*").alias("trades"),
        F.sum("qtty").alias("units"),
        _weighted_mean_price().alias("mean_price"),
        F.min_by("price", "transaction_id").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "transaction_id").alias("close_price"),
    )


def latest_market_price(trades: DataFrame) -> Column:
    """Return the latest `day` with approved trades and its weighted mean `price` as a scalar subquery."""
    daily_prices = trades.groupBy(F.col("transaction_date").alias("day")).agg(
        _weighted_mean_price().alias("price")
    )
    return daily_prices.select(F.max(F.struct("day", "price"))).scalar()


def find_price_outliers(curated: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return transactions priced more than `factor` times above or below the daily median."""
    medians = daily_median(
        curated, "transaction_date", "price", row_id="transaction_id"
    )
    price, median = F.col("price"), F.col("median")
    return (
        curated.join(F.broadcast(medians), "transaction_date")
        .filter((price > median * factor) | (price < median / factor))
        .select("transaction_id", "transaction_date", price, median.alias("day_median"))
        .withColumn("ratio", price / F.col("day_median"))
    )


def _weighted_mean_price() -> Column:
    return F.sum(F.col("qtty") * F.col("price")) / F.sum("qtty")
