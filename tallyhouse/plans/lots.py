"""FIFO lot matching: allocate sales to purchase lots and identify the lots that remain open.

Each purchase maps to an interval of cumulative purchased units, ordered by customer and then by booking order. The
covered part of a sale also maps to an interval, since under FIFO a customer always holds their most recently
purchased units. Matching therefore reduces to intersecting two sets of disjoint intervals, which takes a single sort
and no window partitioned by customer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.operators.moving_cost import (
    units_to_ticks,
    ticks_to_units,
    moving_average_cost,
)
from tallyhouse.operators.ordering import (
    sort_with_sequence,
    with_last_preceding_value,
    with_preceding_sum,
)
from tallyhouse.plans.ledger import MOVEMENT_COLUMNS, is_buy

_TRADE_STRUCT_FIELDS = {
    "id": "transaction_id",
    "date": "transaction_date",
    "price": "price",
}


def match_lots(trades: DataFrame) -> DataFrame:
    """Return one row per matched purchase and sale with the `units` allocated, plus one with a null sale per open lot.

    Units sold in excess of the position are ignored. Quantities are exact to nine decimals.
    """
    intervals = sort_with_sequence(
        _build_unit_intervals(trades), ["trade.start", F.desc("bought")]
    )
    is_purchase = F.col("bought")
    trade = F.col("trade")

    # Every overlap begins at the start of a purchase or sale, which pairs with the last trade on the opposite side.
    with_previous = with_last_preceding_value(
        with_last_preceding_value(intervals, "buy", is_purchase, trade),
        "sale",
        ~is_purchase,
        trade,
    )
    candidate_pairs = with_previous.withColumns(
        {
            "buy": F.when(is_purchase, trade).otherwise(F.col("buy")),
            "sale": F.when(is_purchase, F.col("sale")).otherwise(trade),
        }
    )
    matches = candidate_pairs.filter(F.col("sale.end") > trade["start"])
    matches = matches.select(
        "customer_id",
        "buy",
        "sale",
        (F.least("buy.end", "sale.end") - trade["start"]).alias("ticks"),
    )

    sold_offsets = (
        intervals.filter(~is_purchase)
        .groupBy("customer_id")
        .agg(F.max("trade.end").alias("sold_to"))
    )
    lots = salted_lookup_join(
        intervals.filter(is_purchase),
        sold_offsets,
        ["customer_id"],
        spread_by="trade.id",
    )
    unsold_ticks = (trade["end"] - F.greatest("trade.start", "sold_to")).alias("ticks")
    open_lots = lots.select("customer_id", trade.alias("buy"), unsold_ticks).filter(
        F.col("ticks") > 0
    )

    return matches.unionByName(open_lots, allowMissingColumns=True).select(
        "customer_id",
        *_flatten_trade_struct("buy"),
        *_flatten_trade_struct("sale"),
        ticks_to_units(F.col("ticks")).alias("units"),
    )


def _build_unit_intervals(trades: DataFrame) -> DataFrame:
    columns = ["customer_id", *MOVEMENT_COLUMNS, "units_before", "units_held"]
    balances = moving_average_cost(trades, columns, account="customer_id", exact=True)
    ticks_before = units_to_ticks(F.col("units_before"))
    ticks_after = units_to_ticks(F.col("units_held"))
    offset = F.col("bought_before")
    start = F.when(is_buy(), offset).otherwise(offset - ticks_before).alias("start")
    end = (
        F.when(is_buy(), offset + ticks_after - ticks_before)
        .otherwise(offset - ticks_after)
        .alias("end")
    )
    trade = F.struct(
        start,
        end,
        *(F.col(column).alias(name) for name, column in _TRADE_STRUCT_FIELDS.items()),
    )
    with_offsets = with_preceding_sum(
        balances, "bought_before", F.when(is_buy(), ticks_after - ticks_before)
    ).filter(ticks_after != ticks_before)
    return with_offsets.select(
        "customer_id", is_buy().alias("bought"), trade.alias("trade")
    )


def _flatten_trade_struct(side: str) -> list[Column]:
    return [F.col(side)[name].alias(f"{side}_{name}") for name in _TRADE_STRUCT_FIELDS]
