"""A persisted cost ledger that is updated incrementally from the earliest date with changed movements.

A new or changed trade affects nothing before its own date, even if it changes which trade is a customer's opening
transaction. An update therefore needs only the trades from that date on, plus the prior stored openings and balance.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyhouse.operators.moving_cost import UNITS, Holding
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.plans import ledger
from tallyhouse.plans.curated import curate_between, is_on_or_after, get_earliest_date
from tallyhouse.schema import BOOKING_ORDER, CLEAN_SCHEMA
from tallyhouse.session import checkpoint
from tallyhouse.sources.dated_table import DatedTable

BALANCE_FIELDS = (
    StructField("units_held", UNITS),
    StructField("average_cost", DoubleType()),
)


def get_balance_before(balances: DataFrame, day: date) -> Holding:
    """Return the last stored balance before `day` from a table of movements or daily closing balances."""
    sort_order = (F.desc(name) for name in BOOKING_ORDER if name in balances.columns)
    prior_balances = balances.filter(~is_on_or_after(day)).orderBy(*sort_order)
    return Holding(*(prior_balances.select(*ledger.BALANCE_COLUMNS).first() or ()))


class OpeningsTable(DatedTable):
    """Stores each customer's opening transaction."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType(
            [CLEAN_SCHEMA[name] for name in ("customer_id", *BOOKING_ORDER)]
        )
        super().__init__(spark, folder, schema, day="transaction_date")

    def take_openings(self, trades: DataFrame, start_date: date) -> DataFrame:
        """Given all approved trades from `start_date` on, store the opening transactions and return the rest."""
        trades = checkpoint(trades)
        first_trades = first_per_key(trades, ["customer_id"], BOOKING_ORDER)
        self.replace_from(
            start_date,
            first_trades.join(
                self.read().filter(~is_on_or_after(start_date)),
                "customer_id",
                "left_anti",
            ),
        )
        return trades.join(
            self.read().filter(is_on_or_after(start_date)),
            "transaction_id",
            "left_anti",
        )


class LedgerTable(DatedTable):
    """Stores each movement with its exact running position and unrounded cost, so a scan can resume from any row."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType(
            [*(CLEAN_SCHEMA[name] for name in ledger.MOVEMENT_COLUMNS), *BALANCE_FIELDS]
        )
        super().__init__(spark, f"{folder}/movements", schema, day="transaction_date")
        self._openings = OpeningsTable(spark, f"{folder}/openings")

    def update(
        self, snapshot_rows: DataFrame, since: date | None = None
    ) -> date | None:
        """Update the ledger to match `snapshot_rows`. Return the first restated date, or None if nothing changed.

        `since` is the earliest date of any snapshot row added or removed after the last update. If omitted,
        the full history is compared.
        """
        if not self.restatements.versions():
            self.replace_from(
                date.min,
                ledger.compute_running_balances(self._movements(snapshot_rows, None)),
            )
            return date.min

        stored = self.read()
        movements = self._movements(snapshot_rows, since)
        start_date = _find_earliest_changed_date(
            stored.filter(is_on_or_after(since or date.min)), movements
        )
        if start_date:
            to_restate = movements.filter(is_on_or_after(start_date))
            self.replace_from(
                start_date,
                ledger.compute_running_balances(
                    to_restate, get_balance_before(stored, start_date)
                ),
            )
        return start_date

    def _movements(self, snapshot_rows: DataFrame, since: date | None) -> DataFrame:
        trades = ledger.approved_trades(curate_between(snapshot_rows, since))
        return self._openings.take_openings(trades, since or date.min)


def _find_earliest_changed_date(stored: DataFrame, movements: DataFrame) -> date | None:
    """Return the earliest date of any movement that appears in only one of the two tables."""
    columns = list(ledger.MOVEMENT_COLUMNS)
    row_counts = (
        stored.select(columns)
        .unionByName(movements.select(columns))
        .groupBy(columns)
        .count()
    )
    return get_earliest_date(row_counts.filter(F.col("count") == 1))
