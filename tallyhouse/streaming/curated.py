"""Streaming jobs that maintain the curated table and its derived reports from snapshot rows.

A later record can supersede one that was already counted, which a streaming aggregation can't retract. Each batch
is therefore merged into a stored curated table, and reports are updated incrementally from that merge's change feed.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.functions.dates import month_key
from tallyhouse.jobs.curated_store import CuratedTable
from tallyhouse.jobs.ledger_store import (
    BALANCE_FIELDS,
    OpeningsTable,
    get_balance_before,
)
from tallyhouse.operators import tallies
from tallyhouse.plans import ledger
from tallyhouse.plans.curated import (
    DEDUP_ORDER,
    is_on_or_after,
    get_earliest_date,
    has_status,
    get_period_start,
    total_value,
)
from tallyhouse.plans.reports import CUSTOMER_KEYS, VOLUME_MONTHS
from tallyhouse.schema import APPROVED, CLEAN_COLUMNS, CLEAN_SCHEMA
from tallyhouse.sources.dated_table import DatedTable
from tallyhouse.sources.keyed_table import SIGN_COLUMN
from tallyhouse.sources.versioned import VersionedFolder
from tallyhouse.streaming.base import StreamJob

# The columns that determine whether a version of a transaction is included in a report.
_STATE_COLUMNS = ("transaction_id", *DEDUP_ORDER, "transaction_status")


class CuratedStream(StreamJob):
    """Merges each micro-batch into a stored curated table."""

    def __init__(
        self, spark: SparkSession, folder: str, feed_columns: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, folder)
        self.curated = CuratedTable(spark, f"{folder}/curated", feed_columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.last_batch():
            self.curated.merge_runs(batch_df, batch_id)

    def last_batch(self) -> int:
        return self.curated.last_batch()

    def read(self) -> DataFrame:
        return self.curated.read().select(*CLEAN_COLUMNS, total_value(), "run_at")


class _ReportStream(CuratedStream):
    """Maintains a column-pruned curated table and one `report` version per commit, including other writers' commits."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, feed_columns=self.columns)
        self.report = VersionedFolder(spark, f"{folder}/report")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        for version in range(
            self.report.next_version(), self.curated.commits.next_version()
        ):
            self.follow(self.curated.change_feed(version), version)

    @abstractmethod
    def follow(self, changes: DataFrame, version: int) -> None:
        """Write the report version for a curated table commit, given that commit's signed change feed."""


class MonthlyApprovals(_ReportStream):
    """Maintains the count and total amount of approved transactions per month."""

    columns = (*_STATE_COLUMNS, "transaction_amount")
    _SCHEMA = f"mes string, {tallies.TALLY_FIELDS}"

    def follow(self, changes: DataFrame, version: int) -> None:
        approved = changes.filter(has_status(APPROVED))
        month = month_key("transaction_date").alias("mes")
        deltas = tallies.to_signed_tallies(
            approved, [month], "transaction_amount", F.col(SIGN_COLUMN)
        )
        previous_report = self.report.read_latest(self._SCHEMA)
        self.report.write(
            tallies.merge_tallies(previous_report.unionByName(deltas), ["mes"]), version
        )

    def read(self) -> DataFrame:
        return (
            self.report.read_latest(self._SCHEMA)
            .groupBy("mes")
            .agg(
                tallies.total_count().alias("total_aprovadas"),
                tallies.total_amount().alias("valor_total"),
            )
        )


class CustomerVolumes(_ReportStream):
    """Maintains each customer's approved volume over a three-month window ending at the latest transaction date.

    That date can move backward as well as forward, so it is derived from stored daily row counts. When the
    window moves, only the days that leave or enter it are read from the curated table.
    """

    columns = (*_STATE_COLUMNS, *CUSTOMER_KEYS, "transaction_amount")
    _SCHEMA = f"customer_id string, customer_name string, {tallies.TALLY_FIELDS}"
    _DAYS_SCHEMA = f"transaction_date date, {SIGN_COLUMN} long"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._days = VersionedFolder(spark, f"{folder}/days")

    def follow(self, changes: DataFrame, version: int) -> None:
        old_counts = self._days.read_latest(self._DAYS_SCHEMA, up_to=version - 1)
        if version not in self._days:
            by_day = old_counts.unionByName(changes.select(old_counts.columns)).groupBy(
                "transaction_date"
            )
            self._days.write(
                by_day.agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN)).filter(
                    F.col(SIGN_COLUMN) > 0
                ),
                version,
            )
        old_start = _get_window_start(old_counts)
        new_start = _get_window_start(self._days.read(self._DAYS_SCHEMA, version))

        lower_bound, upper_bound = sorted((old_start, new_start))
        boundary_rows = self.curated.read(version).filter(
            is_on_or_after(lower_bound) & ~is_on_or_after(upper_bound)
        )
        window_changes = boundary_rows.withColumn(
            SIGN_COLUMN, F.lit(1 if new_start < old_start else -1)
        )
        approved = (
            changes.filter(is_on_or_after(old_start))
            .unionByName(window_changes)
            .filter(has_status(APPROVED))
        )
        deltas = tallies.to_signed_tallies(
            approved, CUSTOMER_KEYS, "transaction_amount", F.col(SIGN_COLUMN)
        )
        previous_report = self.report.read_latest(self._SCHEMA)
        self.report.write(
            tallies.merge_tallies(previous_report.unionByName(deltas), CUSTOMER_KEYS),
            version,
        )

    def anchor(self) -> date | None:
        """Return the latest transaction date in the curated table."""
        return (
            self._days.read_latest(self._DAYS_SCHEMA)
            .select(F.max("transaction_date"))
            .first()[0]
        )

    def read(self) -> DataFrame:
        return (
            self.report.read_latest(self._SCHEMA)
            .groupBy(*CUSTOMER_KEYS)
            .agg(
                tallies.total_count().alias("total_transacoes"),
                tallies.total_amount().alias("volume_total"),
            )
        )


class InventoryPosition(_ReportStream):
    """Maintains the daily closing position and average cost.

    Only days on or after the batch's earliest changed trade are recomputed, starting from the prior closing balance.
    """

    columns = (*_STATE_COLUMNS, "customer_id", "transaction_type", "qtty", "price")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = StructType(
            [
                CLEAN_SCHEMA["transaction_date"],
                StructField("movements", LongType()),
                *BALANCE_FIELDS,
            ]
        )
        self._closes = DatedTable(
            spark, self.report.folder, schema, day="transaction_date"
        )
        self._openings = OpeningsTable(spark, f"{folder}/openings")

    def follow(self, changes: DataFrame, version: int) -> None:
        start_date = get_earliest_date(changes.filter(has_status(APPROVED)))
        if start_date:
            trades = ledger.approved_trades(self.curated.read(version)).filter(
                is_on_or_after(start_date)
            )
            movements = self._openings.take_openings(trades, start_date)
            balances = ledger.daily_closing_balances(
                movements,
                get_balance_before(self._closes.read(), start_date),
                exact=True,
            )
            self._closes.replace_from(start_date, balances, version)
        else:
            self._closes.replace_from(
                date.max, self._closes.read().filter(is_on_or_after(date.max)), version
            )

    def read(self) -> DataFrame:
        return ledger.format_balances(
            self._closes.read(), ["transaction_date", "movements"]
        )


def _get_window_start(day_counts: DataFrame) -> date:
    """Return the first day of the window, or `date.max` if there is no data."""
    return get_period_start(day_counts, VOLUME_MONTHS) or date.max
