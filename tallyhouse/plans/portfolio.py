"""Per-customer portfolio metrics: cost ledger, realised gains, holdings and rate of return."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between, month_key
from tallyhouse.functions.returns import rate_of_return
from tallyhouse.operators.moving_cost import moving_average_cost
from tallyhouse.operators.ordering import SEQUENCE_COLUMN
from tallyhouse.plans.ledger import BALANCE_COLUMNS, book_value, covered_units, is_buy
from tallyhouse.plans.prices import latest_market_price

DAYS_PER_YEAR = 365
_TRADE_COLUMNS = (
    "customer_id",
    "transaction_date",
    "transaction_type",
    "qtty",
    "price",
)


def customer_ledger(trades: DataFrame) -> DataFrame:
    """Return all approved trades, including opening trades, with the customer's running position and average cost."""
    columns = ["transaction_id", *_TRADE_COLUMNS, *BALANCE_COLUMNS]
    return _compute_customer_balances(trades, *columns).select(columns)


def realized_gains(trades: DataFrame) -> DataFrame:
    """Compute realised gains over average cost per customer and month, excluding oversold units."""
    balances = _compute_customer_balances(
        trades, *_TRADE_COLUMNS, "units_before", "cost_before"
    )
    sales = balances.filter(~is_buy()).withColumn("covered", covered_units())
    monthly_sales = sales.groupBy(
        "customer_id", month_key("transaction_date").alias("mes")
    ).agg(
        F.count("*").alias("sale_count"),
        F.sum("covered").alias("covered_units"),
        F.sum(F.col("covered") * F.col("price")).alias("proceeds"),
        F.sum(F.col("covered") * F.col("cost_before")).alias("cost_basis"),
    )
    return monthly_sales.withColumn(
        "gain", F.round(F.col("proceeds") - F.col("cost_basis"), 6)
    )


def holdings(trades: DataFrame) -> DataFrame:
    """Return each customer's open position, valued at average cost and at the latest day's mean price."""
    market = latest_market_price(trades)
    closing_balances = (
        _compute_customer_balances(
            trades, "customer_id", "transaction_date", *BALANCE_COLUMNS
        )
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_date"),
            *(F.max_by(name, SEQUENCE_COLUMN).alias(name) for name in BALANCE_COLUMNS),
        )
    )
    units = F.col("units_held")
    return closing_balances.filter(units > 0).withColumns(
        {"book_value": book_value(), "market_value": units * market["price"]}
    )


def return_rates(trades: DataFrame) -> DataFrame:
    """Compute each buyer's money-weighted annual return, valuing the final position at the latest day's mean price.

    Cash flows are netted per day first, so each customer's array is bounded by the number of days rather than trades.
    """
    daily_flows = (
        _compute_customer_balances(
            trades, *_TRADE_COLUMNS, "units_before", "units_held"
        )
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.sum(F.when(is_buy(), F.col("qtty") * F.col("price"))).alias("paid"),
            F.sum(
                F.when(~is_buy(), covered_units() * F.col("price")).otherwise(0.0)
            ).alias("received"),
            F.max_by("units_held", SEQUENCE_COLUMN).alias("units_held"),
        )
    )
    net_flow = F.struct(
        "transaction_date", (F.col("received") - F.zeroifnull("paid")).alias("amount")
    )
    customers = daily_flows.groupBy("customer_id").agg(
        F.sum("paid").alias("invested"),
        F.sum("received").alias("received"),
        F.max_by("units_held", "transaction_date").alias("units_held"),
        F.sort_array(F.collect_list(net_flow)).alias("flows"),
    )
    buyers = customers.filter(F.col("invested").isNotNull()).withColumn(
        "market", latest_market_price(trades)
    )

    def build_cash_flow(day: Column, amount: Column) -> Column:
        return F.struct(
            (days_between(day, "market.day") / DAYS_PER_YEAR).alias("years"),
            amount.alias("amount"),
        )

    market_value = F.col("units_held") * F.col("market.price")
    trade_flows = F.transform(
        "flows", lambda flow: build_cash_flow(flow["transaction_date"], flow["amount"])
    )
    cash_flows = F.array_append(
        trade_flows, build_cash_flow(F.col("market.day"), market_value)
    )
    return buyers.select(
        "customer_id",
        "invested",
        (F.col("received") + market_value).alias("returned"),
        rate_of_return(F.filter(cash_flows, lambda flow: flow["amount"] != 0)).alias(
            "annual_return"
        ),
    )


def _compute_customer_balances(trades: DataFrame, *columns: str) -> DataFrame:
    return moving_average_cost(trades, columns, account="customer_id")
