"""Helpers for the Spark session and the shared checkpoint directory that holds intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Master, memory and catalog are left to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for `df` without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the partition count for persisted state that cannot be repartitioned later.

    This is `spark.sql.shuffle.partitions`. In local mode, if that is unset, use one partition per core.
    """
    config_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if (
        spark.conf.get(config_key, None) is None
        and sc.master.partition("[")[0] == "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(config_key))


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` to parallelise per-row work that costs far more than the shuffle.

    A table with a few large rows may fit in a single row group, which is scanned by a single task.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()),
        key,
    )


def parallel_map(spark: SparkSession, func: Callable, *iterables: Iterable) -> list:
    """Map `func` over `iterables` in a thread pool so that small Spark jobs run concurrently on the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in zip(*iterables)
        ]
        return [future.result() for future in futures]
