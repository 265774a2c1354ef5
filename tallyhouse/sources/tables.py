"""Read the input tables of a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import SNAPSHOT_SCHEMA, SOURCES, Delivery


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column raises an error instead of reading as null."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all previous runs using the fixed snapshot schema."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(
        f"{data_dir}/snapshot_rows.parquet"
    )


def read_raw_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read the pending bulk delivery."""
    return Delivery(*(read_table(spark, data_dir, source.table) for source in SOURCES))
