"""Streaming alerts for customers with repeated transaction rejections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import week_start
from tallyhouse.plans.curated import has_status
from tallyhouse.schema import REJECTED
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.streaming.base import StreamJob

_ALERT_KEYS = ("customer_id", "week_start")
_SCHEMA = "customer_id string, week_start date, rejections long, first_date date, last_date date"


class RejectionAlerts(StreamJob):
    """Maintains one alert per customer and week with at least `threshold` distinct rejected transactions.

    All snapshot rows are considered, curated or not, and a later approval does not retract a rejection.
    """

    stateful = True
    columns = (
        "transaction_id",
        "customer_id",
        "transaction_date",
        "transaction_status",
    )

    def __init__(self, spark: SparkSession, folder: str, threshold: int = 3) -> None:
        super().__init__(spark, folder)
        self._threshold = threshold
        self._table = KeyedTable(
            spark,
            f"{folder}/alerts",
            StructType.fromDDL(_SCHEMA),
            _ALERT_KEYS,
            "week_start",
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        rejected = super().prepare(*streams).filter(has_status(REJECTED))
        with_week = rejected.withColumn("week_start", week_start("transaction_date"))
        # Streaming doesn't support distinct counts, so deduplicate the ids first. Dates skip deduplication, because
        # a duplicate on another day of the week must extend the date range without increasing the count.
        distinct_ids = with_week.select(*_ALERT_KEYS, "transaction_id").dropDuplicates()
        dates = with_week.select(*_ALERT_KEYS, "transaction_date")
        weekly_stats = (
            distinct_ids.unionByName(dates, allowMissingColumns=True)
            .groupBy(*_ALERT_KEYS)
            .agg(
                F.count("transaction_id").alias("rejections"),
                F.min("transaction_date").alias("first_date"),
                F.max("transaction_date").alias("last_date"),
            )
        )
        return weekly_stats.filter(F.col("rejections") >= self._threshold)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch():
            # A replayed batch must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.commit(batch_df, batch_id)

    def last_batch(self) -> int:
        return self._table.last_batch()

    def read(self) -> DataFrame:
        return self._table.read()
