"""Load a delivery's three raw CSV files into a new snapshot."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.fields import DATE_FORMATS
from tallyhouse.operators.ordering import count_rows_by_day
from tallyhouse.plans.cleaning import clean_transactions, parse_fields
from tallyhouse.sources.raw_files import FILE_NAMES, read_raw_folder
from tallyhouse.sources.snapshots import commit_snapshot, stage_snapshot


class RunReport(NamedTuple):
    """Summary of a load run. Only header records are counted, so orphaned detail records are not reported."""

    status: str
    raw_records: int
    clean_records: int
    removed_records: int
    output_path: str
    columns: list[str]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        values = (
            F.lit(value).cast("long") if isinstance(value, int) else F.lit(value)
            for value in self
        )
        return spark.range(0, 1, numPartitions=1).select(*values).toDF(*self._fields)


def run_load(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    file_names: Sequence[str] = FILE_NAMES,
    date_formats: Sequence[str] = DATE_FORMATS,
    stop_if: Column | None = None,
) -> RunReport:
    """Read and clean the delivery in `raw_folder` and add it to `processed_folder` as a snapshot.

    The snapshot is committed last, so a failed run publishes nothing. An unreadable delivery raises
    DeliveryError before anything is written. See `fields.parse_date` for `date_formats`. The run fails at
    write time if any clean row matches `stop_if`.
    """
    delivery = read_raw_folder(spark, raw_folder, file_names)
    daily_counts = count_rows_by_day(
        parse_fields(delivery.headers, ["transaction_date"], date_formats),
        "transaction_date",
    )
    raw_count = sum(daily_counts.values())
    clean_df = clean_transactions(delivery, date_formats=date_formats)
    staged_path = stage_snapshot(clean_df, processed_folder, stop_if, daily_counts)
    clean_count = spark.read.schema(clean_df.schema).parquet(staged_path).count()
    output_path = commit_snapshot(spark, staged_path, processed_folder)
    return RunReport(
        "success",
        raw_count,
        clean_count,
        raw_count - clean_count,
        output_path,
        clean_df.columns,
    )
