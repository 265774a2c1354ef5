"""Persistent tables with one row per transaction, maintained by incremental upserts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyhouse.plans.curated import DEDUP_ORDER, deduplicate_transactions, latest_date
from tallyhouse.schema import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    CONTACT_COLUMNS,
    SNAPSHOT_SCHEMA,
    TRADE_FIELDS,
)
from tallyhouse.session import checkpoint
from tallyhouse.sources.keyed_table import ADDED, DISPLACED, PREVIOUS_COLUMN, KeyedTable

_VALUE_COLUMNS = (*TRADE_FIELDS, *CONTACT_COLUMNS)
_RUN_COLUMNS = ("first_run_at", "last_run_at")


class CuratedTable(KeyedTable):
    """Materialized curated table that stores the earliest-dated record of each transaction, with its `run_at`.

    A merge reads only the ID, date and run timestamp of existing rows. If given, `feed_columns` must include those;
    the table is then limited to `feed_columns` and its change feed includes the full pre-image of updated rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed_columns: Sequence[str] = (),
        buckets: int | None = None,
    ) -> None:
        schema = StructType(
            [SNAPSHOT_SCHEMA[name] for name in feed_columns or SNAPSHOT_SCHEMA.names]
        )
        super().__init__(
            spark,
            folder,
            schema,
            keys=["transaction_id"],
            cluster_by="transaction_date",
            buckets=buckets,
        )
        self._former_columns = feed_columns or DEDUP_ORDER

    def merge_runs(self, snapshot_df: DataFrame, batch_id: int | None = None) -> int:
        """Merge snapshot rows from any runs, in any order, and return the commit version."""
        return self._merge(
            deduplicate_transactions(snapshot_df),
            self.rows_for(snapshot_df),
            DEDUP_ORDER,
            batch_id,
        )

    def merge_delivery(self, clean_df: DataFrame) -> int:
        """Merge a clean delivery as the latest run. A row is updated only if the incoming date is strictly earlier."""
        now = F.lit(datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")).cast(
            "timestamp_ntz"
        )
        source_df = checkpoint(clean_df.select(*CLEAN_COLUMNS, now.alias("run_at")))
        return self._merge(
            source_df, self.rows_for(source_df), ["transaction_date"], None
        )

    def read_with_actions(self, version: int) -> DataFrame:
        """Read the table as of `version`, with each row's `merge_action` in that commit: inserted, updated or kept."""
        updated_df = self.change_feed(version, [DISPLACED]).select(
            *self.keys, F.lit("updated").alias("merge_action")
        )
        unchanged_df = (
            self.read(version - 1)
            .join(updated_df, self.keys, "left_anti")
            .withColumn("merge_action", F.lit("kept"))
        )
        upserted_df = (
            self.change_feed(version, [ADDED])
            .select(self.columns)
            .join(updated_df, self.keys, "left")
        )
        return unchanged_df.unionByName(
            upserted_df.fillna({"merge_action": "inserted"})
        )

    def _merge(
        self,
        source_df: DataFrame,
        target_df: DataFrame,
        order_by: Sequence[str],
        batch_id: int | None,
    ) -> int:
        """Commit source rows that are new or sort before the matching target row on the `order_by` columns."""
        previous_df = target_df.select(
            *self.keys, F.struct(*self._former_columns).alias(PREVIOUS_COLUMN)
        )
        previous = F.col(PREVIOUS_COLUMN)
        should_update = F.struct(*order_by) < F.struct(
            *(previous[name].alias(name) for name in order_by)
        )
        return self.commit(
            source_df.join(previous_df, self.keys, "left").filter(
                previous.isNull() | should_update
            ),
            batch_id,
        )


class LatestTable(KeyedTable):
    """Current-state table that stores the latest record of each transaction and the first and last run it appeared in."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        run_fields = (StructField(name, TimestampNTZType()) for name in _RUN_COLUMNS)
        schema = StructType([*CLEAN_SCHEMA, *run_fields])
        super().__init__(
            spark,
            folder,
            schema,
            keys=["transaction_id"],
            cluster_by="transaction_date",
            buckets=buckets,
        )

    def upsert(self, snapshot_df: DataFrame) -> int:
        """Upsert rows from any runs. Idempotent and order-independent, so an older run can't overwrite a newer one."""
        source_df = snapshot_df.withColumns(
            dict.fromkeys(_RUN_COLUMNS, F.col("run_at"))
        )
        target_df = self.rows_for(snapshot_df).withColumn(
            PREVIOUS_COLUMN, F.struct(*_RUN_COLUMNS)
        )
        if snapshot_df.filter(
            F.col("run_at") <= latest_date(self.read(), "last_run_at")
        ).isEmpty():
            # When runs arrive in order, all matched rows are overwritten, so skip reading their value columns.
            target_df = target_df.drop(*_VALUE_COLUMNS)
        combined_df = source_df.select(self.columns).unionByName(
            target_df, allowMissingColumns=True
        )
        merged_df = combined_df.groupBy(self.keys).agg(
            F.max_by(F.struct(*_VALUE_COLUMNS), "last_run_at").alias("newest"),
            F.min("first_run_at").alias("first_run_at"),
            F.max("last_run_at").alias("last_run_at"),
            F.max(PREVIOUS_COLUMN).alias(PREVIOUS_COLUMN),
        )
        return self.commit(
            merged_df.filter(
                ~F.col(PREVIOUS_COLUMN).eqNullSafe(F.struct(*_RUN_COLUMNS))
            ).select("*", "newest.*")
        )
