"""Inventory ledger with a single position and moving average cost shared across all customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_key, month_label, month_start
from tallyhouse.functions.numbers import round_to_hundredths
from tallyhouse.operators.moving_cost import Holding, moving_average_cost
from tallyhouse.operators.ordering import SEQUENCE_COLUMN, with_preceding_count
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.plans.curated import curate, has_status
from tallyhouse.schema import APPROVED, BOOKING_ORDER, BUY
from tallyhouse.session import checkpoint

MOVEMENT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_type",
    "qtty",
    "price",
)
BALANCE_COLUMNS = ("units_held", "average_cost")


def is_buy() -> Column:
    return F.col("transaction_type") == BUY


def covered_units() -> Column:
    """Return the sale quantity, capped at the position held before the sale."""
    return F.least("qtty", "units_before")


def book_value() -> Column:
    return F.col("units_held") * F.col("average_cost")


def approved_trades(curated: DataFrame) -> DataFrame:
    """Filter to approved transactions, the only ones that affect inventory, and select the ledger columns."""
    return curated.filter(has_status(APPROVED)).select("customer_id", *MOVEMENT_COLUMNS)


def get_opening_transactions(trades: DataFrame) -> DataFrame:
    """Return each customer's first approved trade and the number of subsequent trades."""
    per_customer = trades.groupBy("customer_id").agg(
        F.min_by(F.struct(*MOVEMENT_COLUMNS), F.struct(*BOOKING_ORDER)).alias(
            "opening"
        ),
        (F.count("*") - 1).alias("later_movements"),
    )
    return per_customer.select("customer_id", "opening.*", "later_movements")


def exclude_opening_transactions(trades: DataFrame) -> DataFrame:
    """Return the ledger movements: all approved trades except each customer's first. Reads `trades` twice.

    Opening trades are removed with an anti join on transaction id, so the full dataset is never partitioned by customer.
    """
    opening_ids = first_per_key(trades, ["customer_id"], BOOKING_ORDER).select(
        "transaction_id"
    )
    return trades.join(opening_ids, "transaction_id", "left_anti")


def extract_movements(snapshot_rows: DataFrame) -> DataFrame:
    """Extract the ledger movements from the snapshots, checkpointing so that deduplication runs only once."""
    return exclude_opening_transactions(
        checkpoint(approved_trades(curate(snapshot_rows)))
    )


def compute_running_balances(
    movements: DataFrame, opening: Holding = Holding()
) -> DataFrame:
    """Compute the exact position and unrounded average cost after each movement."""
    columns = [*MOVEMENT_COLUMNS, *BALANCE_COLUMNS]
    return moving_average_cost(movements, columns, opening=opening, exact=True).select(
        columns
    )


def format_balances(
    balances: DataFrame, passthrough_columns: Sequence[Column | str] = MOVEMENT_COLUMNS
) -> DataFrame:
    """Select `passthrough_columns` plus the balance columns, rounded to two decimals and aliased for reporting."""
    return balances.select(
        *passthrough_columns,
        round_to_hundredths(F.col("units_held")).alias("estoque_acumulado"),
        round_to_hundredths(F.col("average_cost")).alias("preco_medio"),
    )


def cost_ledger(movements: DataFrame) -> DataFrame:
    """Return each movement with the resulting position and average cost, rounded to two decimals."""
    return format_balances(
        moving_average_cost(movements, [*MOVEMENT_COLUMNS, *BALANCE_COLUMNS])
    )


def daily_closing_balances(
    movements: DataFrame, opening: Holding = Holding(), exact: bool = False
) -> DataFrame:
    """Compute turnover and closing balance for each day with a movement. With `exact`, the position is a decimal."""
    columns = ["transaction_date", "transaction_type", "qtty", *BALANCE_COLUMNS]
    balances = moving_average_cost(movements, columns, opening=opening, exact=exact)
    return balances.groupBy("transaction_date").agg(
        F.count("*").alias("movements"),
        _sum_units_if(is_buy()).alias("units_bought"),
        _sum_units_if(~is_buy()).alias("units_sold"),
        *(F.max_by(name, SEQUENCE_COLUMN).alias(name) for name in BALANCE_COLUMNS),
    )


def monthly_closing_balances(daily_balances: DataFrame) -> DataFrame:
    """Return the month-end average cost and position from the output of `daily_closing_balances`."""
    monthly_balances = daily_balances.groupBy(
        month_start("transaction_date").alias("month")
    ).agg(*(F.max_by(name, "transaction_date").alias(name) for name in BALANCE_COLUMNS))
    formatted = format_balances(
        monthly_balances,
        [month_key("month").alias("mes"), month_label("month").alias("month_label")],
    )
    return formatted.select("mes", "month_label", "preco_medio", "estoque_acumulado")


def daily_valuation(daily_balances: DataFrame) -> DataFrame:
    """Add book value to the output of `daily_closing_balances` and forward-fill balances on days without movements."""
    balance_date = F.col("transaction_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(balance_date).over(Window.orderBy(balance_date)), 1),
        balance_date,
    )
    filled = daily_balances.withColumn("last_day", fill_end_date).withColumn(
        "valuation_date", F.explode(F.sequence(balance_date, "last_day"))
    )
    turnover = (
        F.when(F.col("valuation_date") == balance_date, F.col(name))
        .otherwise(0)
        .alias(name)
        for name in ("movements", "units_bought", "units_sold")
    )
    return filled.select(
        "valuation_date", *turnover, *BALANCE_COLUMNS, book_value().alias("book_value")
    )


def monthly_rollforward(movements: DataFrame) -> DataFrame:
    """Build the inventory roll-forward for each month with a movement: opening + purchases - cost of sales = closing.

    Oversold units are excluded from cost and proceeds, and are reported separately.
    """
    columns = [
        *MOVEMENT_COLUMNS[1:],
        *BALANCE_COLUMNS,
        "units_before",
        "cost_before",
        "shortfall",
    ]
    units_sold = F.when(is_buy(), 0.0).otherwise(covered_units())
    monthly_totals = (
        moving_average_cost(movements, columns)
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            F.sum(
                F.when(is_buy(), F.col("qtty") * F.col("price")).otherwise(0.0)
            ).alias("purchases"),
            F.sum(units_sold * F.col("cost_before")).alias("cost_of_sales"),
            F.max_by(book_value(), SEQUENCE_COLUMN).alias("closing_value"),
            F.sum(units_sold * F.col("price")).alias("proceeds"),
            F.sum(units_sold * (F.col("price") - F.col("cost_before"))).alias("gain"),
            F.sum("shortfall").alias("oversold_units"),
        )
    )
    opening_value = F.lag("closing_value", default=0.0).over(Window.orderBy("month"))
    return monthly_totals.select(
        month_key("month").alias("mes"),
        opening_value.alias("opening_value"),
        *monthly_totals.columns[1:],
    )


def find_oversold_sales(movements: DataFrame) -> DataFrame:
    """Find sales that exceed the position held. The ledger ignores the excess units."""
    columns = [
        "transaction_id",
        "customer_id",
        "transaction_date",
        "qtty",
        "units_before",
        "shortfall",
    ]
    return (
        moving_average_cost(movements, columns)
        .filter(F.col("shortfall") > 0)
        .select(columns)
    )


def holding_periods(movements: DataFrame) -> DataFrame:
    """Return each holding period, from the buy that opens a position to the sale that closes it."""
    balances = moving_average_cost(
        movements, [*BOOKING_ORDER, "transaction_type", "qtty", "units_held"]
    )
    closes_position = ~is_buy() & (F.col("units_held") == 0)
    # A sale against a zero position forms its own period; these are the only periods without a buy.
    periods = (
        with_preceding_count(balances, "stretch", closes_position)
        .groupBy("stretch")
        .agg(
            F.min_by("transaction_id", SEQUENCE_COLUMN).alias("first_transaction_id"),
            F.min("transaction_date").alias("start_date"),
            F.max(F.when(closes_position, F.col("transaction_date"))).alias("end_date"),
            F.count("*").alias("movements"),
            F.max("units_held").alias("peak_units"),
            _sum_units_if(is_buy()).alias("units_bought"),
        )
    )
    return periods.filter(F.col("units_bought") > 0).drop("stretch")


def _sum_units_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("qtty")).otherwise(0.0))
