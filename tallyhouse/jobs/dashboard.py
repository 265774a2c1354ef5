"""Refresh the materialized dashboard datasets."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_date_range
from tallyhouse.plans import dashboard, ledger, reports
from tallyhouse.plans.curated import curate
from tallyhouse.session import checkpoint
from tallyhouse.sources.versioned import replace_tables


def refresh_dashboard(
    snapshot_df: DataFrame,
    folder: str,
    start: date | None = None,
    end: date | None = None,
) -> dict[str, DataFrame]:
    """Compute all datasets from a single scan of the snapshots and publish them together as a new version.

    The date range only filters the output. It doesn't reset the ledger or shift the trailing windows.
    """
    curated_df = checkpoint(curate(snapshot_df).drop("customer_email", "total_value"))
    transaction_date = F.col("transaction_date")
    in_range = in_date_range(transaction_date, start, end)
    in_range_df = curated_df.filter(in_range)
    history_df = curated_df.filter(in_date_range(transaction_date, None, end))
    daily_balances_df = ledger.daily_closing_balances(
        ledger.exclude_opening_transactions(ledger.approved_trades(history_df))
    )
    ranking_df = reports.customer_ranking(reports.customer_volumes(curated_df))
    datasets = {
        "totals": dashboard.transaction_totals(in_range_df),
        "mean_rejections": reports.mean_monthly_rejections(curated_df),
        "top_customer": ranking_df.filter(F.col("rank") == 1).drop("rank"),
        "monthly_status": dashboard.monthly_status_counts(in_range_df),
        "monthly_cost_and_position": ledger.monthly_closing_balances(
            daily_balances_df.filter(in_range)
        ),
        "top_transactions": dashboard.top_transactions(in_range_df),
        "status_share": dashboard.status_distribution(in_range_df),
        "customer_ranking": ranking_df,
    }
    return replace_tables(snapshot_df.sparkSession, datasets, folder)


def get_dashboard_metrics(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return all dashboard metrics in long format, with one (component, label, figure) row per value."""

    def select_metric(
        component: str, dataset_name: str, label_col: Column | str, value_col: str
    ) -> DataFrame:
        df = (
            datasets[dataset_name]
            .select(F.lit(component), label_col, value_col)
            .toDF("component", "label", "figure")
        )
        return df.select(
            "component", F.col("label").cast("string"), F.col("figure").cast("double")
        )

    all_label = F.lit(dashboard.ALL)
    metric_dfs = (
        select_metric("total_transactions", "totals", all_label, "total_transactions"),
        select_metric("total_approved", "totals", all_label, "total_approved"),
        select_metric(
            "mean_rejections", "mean_rejections", all_label, "media_rejeicoes_por_mes"
        ),
        select_metric("top_customer", "top_customer", "customer_id", "volume_total"),
        select_metric(
            "monthly_status",
            "monthly_status",
            F.concat_ws("/", "mes", "transaction_status"),
            "total",
        ),
        select_metric(
            "monthly_cost", "monthly_cost_and_position", "mes", "preco_medio"
        ),
        select_metric(
            "monthly_position", "monthly_cost_and_position", "mes", "estoque_acumulado"
        ),
        select_metric(
            "top_transactions",
            "top_transactions",
            "transaction_id",
            "transaction_amount",
        ),
        select_metric("status_share", "status_share", "transaction_status", "pct"),
        select_metric("customer_ranking", "customer_ranking", "rank", "volume_total"),
    )
    return reduce(DataFrame.unionByName, metric_dfs)
