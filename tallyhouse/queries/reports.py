"""Business report and dashboard queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import catalog
from tallyhouse.jobs.dashboard import get_dashboard_metrics, refresh_dashboard
from tallyhouse.plans import dashboard, estimates, reports
from tallyhouse.plans.curated import curate_between, curate_last_months
from tallyhouse.queries import inputs
from tallyhouse.session import work_folder
from tallyhouse.sources.tables import read_snapshot_rows
from tallyhouse.sources.versioned import replace_table


def approved_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount of approved transactions per month, published as `v_aprovadas_por_mes`."""
    monthly_df = reports.approved_by_month(inputs.curated(spark, data_dir))
    return catalog.register_temp_view(monthly_df, catalog.APPROVED_VIEW)


def customer_volume_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved volume per customer for the last three months of data, published as `v_top_cliente_3m`."""
    return catalog.register_temp_view(
        _read_customer_volumes(spark, data_dir), catalog.VOLUMES_VIEW
    )


def top_customer_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the largest approved volume in the last three months of data."""
    return reports.top_customer(_read_customer_volumes(spark, data_dir))


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers from the last three months by approved volume."""
    return reports.customer_ranking(_read_customer_volumes(spark, data_dir))


def mean_monthly_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean monthly rejections for the last year of data, published as `v_media_rejeicoes_mes`."""
    mean_df = reports.mean_monthly_rejections(inputs.curated(spark, data_dir))
    return catalog.register_temp_view(mean_df, catalog.REJECTIONS_VIEW)


def rolling_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers for each month, ranked over a rolling three-month window."""
    columns = (
        "customer_id",
        "transaction_date",
        "transaction_status",
        "transaction_amount",
    )
    return reports.rolling_top_customers(
        inputs.checkpoint_curated(spark, data_dir, *columns)
    )


def rolling_rejection_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling one-year mean of monthly rejections for each month."""
    return reports.rolling_rejection_mean(inputs.curated(spark, data_dir))


def dashboard_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four KPIs."""
    return dashboard.scorecards(
        inputs.checkpoint_curated(spark, data_dir, *inputs.VOLUME_COLUMNS)
    )


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by month and status."""
    return dashboard.monthly_status_counts(inputs.curated(spark, data_dir))


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest transactions by amount."""
    return dashboard.top_transactions(inputs.curated(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of transactions per status."""
    return dashboard.status_distribution(inputs.curated(spark, data_dir))


def transactions_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = inputs.RANGE_START,
    end: date | None = inputs.RANGE_END,
) -> DataFrame:
    """Return the curated transactions in the dashboard's date range."""
    return curate_between(read_snapshot_rows(spark, data_dir), start, end)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 1, 1),
    end: date | None = date(2024, 12, 31),
) -> DataFrame:
    """Write all dashboard datasets for a date range and return their metrics."""
    return get_dashboard_metrics(
        refresh_dashboard(
            read_snapshot_rows(spark, data_dir),
            work_folder(spark, "dashboard"),
            start,
            end,
        )
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary table by month, status and type, including all subtotals."""
    return replace_table(
        dashboard.rollup(inputs.curated(spark, data_dir)), work_folder(spark, "rollup")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active customers per month and per three-month window."""
    return estimates.estimate_active_customers(read_snapshot_rows(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transaction amounts by month and status."""
    return estimates.estimate_amount_quantiles(inputs.curated(spark, data_dir))


def _read_customer_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    recent_df = curate_last_months(
        read_snapshot_rows(spark, data_dir),
        reports.VOLUME_MONTHS,
        inputs.VOLUME_COLUMNS,
    )
    return reports.customer_volumes(recent_df)
