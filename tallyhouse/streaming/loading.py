"""Streaming ingestion of raw data, either as complete deliveries or as separate header and detail streams."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import deliveries
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.plans import cleaning
from tallyhouse.schema import CLEAN_SCHEMA, DETAILS, HEADERS, SOURCES
from tallyhouse.session import checkpoint, parallel_map
from tallyhouse.sources.keyed_table import REMOVED_COLUMN, KeyedTable
from tallyhouse.sources.versioned import VersionedFolder
from tallyhouse.streaming.base import StreamJob

_LOADED_SCHEMA = ", ".join(
    [
        "delivery_id long",
        *(f"{field.name} {field.dataType.simpleString()}" for field in CLEAN_SCHEMA),
        "landed_at timestamp_ntz",
        *(f"{source.name}_extra map<string, string>" for source in SOURCES),
    ]
)
_FAILED_SCHEMA = "delivery_id long, landed_at timestamp_ntz, message string"


class DeliveryLoader(StreamJob):
    """Cleans each landed delivery and appends its rows to `clean`. Failures go to `failed` with an error message."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._clean = VersionedFolder(spark, f"{folder}/clean")
        self._failed = VersionedFolder(spark, f"{folder}/failed")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = deliveries.validate_deliveries(batch_df)
        transforms = {
            self._clean: deliveries.clean_rows,
            self._failed: deliveries.failures,
        }
        pending_sinks = [sink for sink in transforms if batch_id not in sink]
        parallel_map(
            self.spark,
            lambda sink: sink.write(transforms[sink](validated), batch_id),
            pending_sinks,
        )

    def last_batch(self) -> int:
        return max(self._clean.next_version(), self._failed.next_version()) - 1

    def read(self) -> DataFrame:
        return self._clean.read_appended(_LOADED_SCHEMA)

    def failures(self) -> DataFrame:
        return self._failed.read_appended(_FAILED_SCHEMA)


class RecordMatcher(StreamJob):
    """Maintains the clean table by matching a stream of headers with a stream of details.

    The state store holds the header and detail with the lowest `line_no` for each id, so unmatched records are
    buffered indefinitely. A stream-stream join couldn't retract a row when a record with a lower `line_no`
    arrives later.
    """

    stateful = True

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder)
        self._customers = customers
        self._table = KeyedTable(
            spark,
            f"{folder}/clean",
            CLEAN_SCHEMA,
            ["transaction_id"],
            "transaction_date",
        )

    @cached_property
    def _contacts(self) -> DataFrame:
        return checkpoint(cleaning.get_customer_contacts(self._customers))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        headers, details = (
            cleaning.parse_records(stream, source).select(
                "transaction_id",
                F.struct("line_no", *source.fields[1:]).alias(source.name),
            )
            for stream, source in zip(streams, (HEADERS, DETAILS), strict=True)
        )
        first_records = (
            F.min(source.name).alias(source.name) for source in (HEADERS, DETAILS)
        )
        return (
            headers.unionByName(details, allowMissingColumns=True)
            .groupBy("transaction_id")
            .agg(*first_records)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when the batch is evaluated, so evaluate it even if its rows are already stored.
        matched = checkpoint(
            batch_df.dropna()
            .select("transaction_id", "headers.*", "details.*")
            .drop("line_no")
        )
        if batch_id > self.last_batch():
            enriched = salted_lookup_join(
                matched, self._contacts, ["customer_id"], spread_by="transaction_id"
            )
            self._table.commit(
                enriched.withColumn(REMOVED_COLUMN, ~cleaning.all_valid()), batch_id
            )

    def last_batch(self) -> int:
        return self._table.last_batch()

    def read(self) -> DataFrame:
        return self._table.read()
