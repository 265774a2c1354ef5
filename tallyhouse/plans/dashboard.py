"""Datasets for the dashboard components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_key, month_label, month_start
from tallyhouse.plans import reports
from tallyhouse.plans.curated import has_status
from tallyhouse.schema import APPROVED

ALL = "all"


def transaction_totals(curated: DataFrame) -> DataFrame:
    """Return a single row with the total and approved transaction counts."""
    return curated.agg(
        F.count("*").alias("total_transactions"),
        F.count_if(has_status(APPROVED)).alias("total_approved"),
    )


def scorecards(curated: DataFrame) -> DataFrame:
    """Return a single row of KPIs: transaction totals, mean monthly rejections and the top customer."""
    top_customer = reports.top_customer(reports.customer_volumes(curated))
    metrics = transaction_totals(curated).withColumns(
        {
            "media_rejeicoes_por_mes": reports.mean_monthly_rejections(
                curated
            ).scalar(),
            "top": top_customer.select(
                F.struct("customer_name", "volume_total")
            ).scalar(),
        }
    )
    top_customer_columns = {
        "top_customer_name": F.col("top.customer_name"),
        "top_customer_volume": F.col("top.volume_total"),
    }
    return metrics.withColumns(top_customer_columns).drop("top")


def monthly_status_counts(curated: DataFrame) -> DataFrame:
    """Count transactions per month and status. The month key includes the year to keep different years separate."""
    counts = curated.groupBy(
        month_start("transaction_date").alias("month"), "transaction_status"
    ).count()
    return counts.select(
        month_key("month").alias("mes"),
        month_label("month").alias("month_label"),
        "transaction_status",
        F.col("count").alias("total"),
    )


def top_transactions(curated: DataFrame, limit: int = 5) -> DataFrame:
    """Return the largest transactions by amount, regardless of status."""
    sort_order = (F.desc("transaction_amount"), "transaction_id")
    top_rows = (
        curated.select("transaction_id", "transaction_amount")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_order)).cast("long").alias("rank"), "*"
    )


def status_distribution(curated: DataFrame) -> DataFrame:
    """Return the transaction count and percentage for each status."""
    counts = curated.groupBy("transaction_status").agg(F.count("*").alias("total"))
    return counts.withColumn(
        "pct", 100 * F.col("total") / F.sum("total").over(Window.partitionBy())
    )


def rollup(curated: DataFrame) -> DataFrame:
    """Build a cube of totals by month, status and type. Rolled-up dimensions are labelled 'all'.

    Rows are pre-aggregated per customer before the cube expands them into eight grouping sets.
    """
    dimensions = ("mes", "transaction_status", "transaction_type")
    per_customer = (
        curated.withColumn("mes", month_key("transaction_date"))
        .groupBy(*dimensions, "customer_id")
        .agg(
            F.count("*").alias("total"),
            F.sum("transaction_amount").alias("amount"),
            F.sum("total_value").alias("total_value"),
        )
    )
    cube_totals = per_customer.cube(*dimensions).agg(
        F.sum("total").alias("total"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("amount"),
        F.sum("total_value").alias("total_value"),
    )
    return cube_totals.fillna(ALL, list(dimensions))
