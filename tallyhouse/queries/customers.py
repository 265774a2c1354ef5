"""Queries on customer positions and behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import segments
from tallyhouse.plans import customers, lots, portfolio
from tallyhouse.queries import inputs
from tallyhouse.session import checkpoint


def customer_cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every approved transaction with the customer's resulting position and average cost."""
    return portfolio.customer_ledger(inputs.read_trades(spark, data_dir))


def customer_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realised gain or loss on sales per customer and month."""
    return portfolio.realized_gains(inputs.read_trades(spark, data_dir))


def customer_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's closing position, valued at average cost and at the latest market price."""
    return portfolio.holdings(checkpoint(inputs.read_trades(spark, data_dir)))


def fifo_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer's sales to purchase lots in FIFO order, and include the remaining open lots."""
    return lots.match_lots(inputs.read_trades(spark, data_dir))


def customer_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's money-weighted annual return."""
    return portfolio.return_rates(checkpoint(inputs.read_trades(spark, data_dir)))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lifetime profile per customer."""
    return customers.customer_summary(inputs.curated(spark, data_dir))


def opening_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each monthly cohort of new customers are active in each subsequent month."""
    return customers.cohort_retention(inputs.curated(spark, data_dir))


def rejection_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive rejections per customer."""
    return customers.rejection_streaks(inputs.curated(spark, data_dir))


def rejected_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejection, matched to its approved retry within a week, if any."""
    return customers.match_rejections_to_retries(inputs.curated(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by trading behaviour."""
    return segments.customer_segments(inputs.curated(spark, data_dir))
