"""Base class for streaming jobs, providing an output folder, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import default_settings, get_state_partition_count
from tallyhouse.sources import folders

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class CheckpointError(RuntimeError):
    """Raised when a job's tables contain batches that are missing from its checkpoint."""


class StreamJob(ABC):
    """Maintains the tables in `folder` from one or more streams.

    On restart, Spark replays the unfinished batch with the same id. Every table commits the batch id with the data
    and skips ids it has already committed, giving exactly-once semantics. No job uses a watermark, because late
    data is always accepted.
    """

    # Whether `prepare` aggregates, in which case each batch contains only the updated keys.
    stateful = False
    # The columns to select from the input streams.
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        (stream,) = streams
        return stream.select(*self.columns)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent."""

    @abstractmethod
    def last_batch(self) -> int:
        """Return the id of the latest batch that is at least partially stored, or -1 if there is none."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. '5 minutes'. If omitted, process available data and stop.

        Raises CheckpointError if the checkpoint was reset or rolled back, since new data would reuse the ids of
        committed batches.
        """
        last_planned_batch = max(
            folders.list_child_numbers(self.spark, f"{self.folder}/checkpoint/offsets"),
            default=-1,
        )
        if self.last_batch() > last_planned_batch:
            raise CheckpointError(
                f"The checkpoint in {self.folder} is behind its tables; start again in a new folder"
            )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update" if self.stateful else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.apply)
        )
        # State never expires, so keep it on disk. Set the partition count because AQE can't coalesce state partitions.
        state_settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.shuffle.partitions": str(get_state_partition_count(self.spark)),
        }
        with default_settings(self.spark, state_settings if self.stateful else {}):
            return writer.start()
