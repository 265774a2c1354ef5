"""Queries on the shared inventory and its moving average cost."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_date_range
from tallyhouse.jobs import catalog
from tallyhouse.jobs.ledger_store import LedgerTable
from tallyhouse.plans import ledger, movement_lists, prices
from tallyhouse.plans.curated import is_on_or_after, get_earliest_date
from tallyhouse.queries import inputs
from tallyhouse.session import repartition_for_parallelism, work_folder
from tallyhouse.sources.tables import read_snapshot_rows, read_table


def inventory_cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and average cost after every movement, published as `v_preco_medio_estoque`."""
    return catalog.register_temp_view(
        ledger.cost_ledger(inputs.read_movements(spark, data_dir)), catalog.LEDGER_VIEW
    )


def ledger_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = inputs.RANGE_START,
    end: date | None = inputs.RANGE_END,
) -> DataFrame:
    """Return the ledger rows in the dashboard's date range. Later rows can't affect the result and aren't read."""
    transaction_date = F.col("transaction_date")
    rows_through_end = read_snapshot_rows(spark, data_dir).filter(
        in_date_range(transaction_date, None, end)
    )
    return ledger.cost_ledger(ledger.extract_movements(rows_through_end)).filter(
        in_date_range(transaction_date, start, None)
    )


def ledger_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as of the second-to-last run, update it with the latest run and return the restated rows."""
    all_runs = read_snapshot_rows(spark, data_dir)
    earlier_runs, latest_run = inputs.split_latest_run(all_runs)
    table = LedgerTable(spark, work_folder(spark, "ledger"))
    table.update(earlier_runs)
    first_restated_date = table.update(all_runs, since=get_earliest_date(latest_run))
    return ledger.format_balances(
        table.read().filter(is_on_or_after(first_restated_date))
    )


def monthly_cost_and_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average cost and position at each month end."""
    return ledger.monthly_closing_balances(
        ledger.daily_closing_balances(inputs.read_movements(spark, data_dir))
    )


def daily_inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing position, average cost and book value for every calendar day."""
    return ledger.daily_valuation(
        ledger.daily_closing_balances(inputs.read_movements(spark, data_dir))
    )


def monthly_inventory_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's opening and closing book value through purchases and sales, with the gain on sales."""
    return ledger.monthly_rollforward(inputs.read_movements(spark, data_dir))


def oversold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that exceeded the available position."""
    return ledger.find_oversold_sales(inputs.read_movements(spark, data_dir))


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's holding periods, each running from one zero position to the next."""
    return ledger.holding_periods(inputs.read_movements(spark, data_dir))


def opening_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first approved transaction, which is excluded from the ledger."""
    return ledger.get_opening_transactions(inputs.read_trades(spark, data_dir))


def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily open, high, low, close and weighted mean trade prices."""
    return prices.daily_price_summary(inputs.read_trades(spark, data_dir))


def pack_movement_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the ledger's movements into parallel arrays per customer and month."""
    return movement_lists.pack_by_customer_and_month(
        inputs.read_movements(spark, data_dir)
    )


def pack_movement_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each customer's monthly movements into parts of at most 100, to bound array size for large customers."""
    return movement_lists.pack_in_parts(inputs.read_movements(spark, data_dir))


def average_cost_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the SQL function `fn_preco_medio` to each stored movement list and return one row per element."""
    packed = repartition_for_parallelism(
        read_table(spark, data_dir, "movement_lists"), "list_id"
    )
    return movement_lists.unpack_with_costs(packed, ["list_id"])
