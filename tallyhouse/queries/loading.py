"""Load queries for the bulk delivery in the raw tables and the archive of landed deliveries."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import catalog, deliveries
from tallyhouse.jobs.load import run_load
from tallyhouse.plans import cleaning
from tallyhouse.plans.curated import deduplicate_with_counts, total_value
from tallyhouse.schema import BOOKING_ORDER, CLEAN_COLUMNS, CLEAN_SCHEMA
from tallyhouse.session import repartition_for_parallelism, work_folder
from tallyhouse.sources import landed, snapshots
from tallyhouse.sources.raw_files import write_raw_folder
from tallyhouse.sources.tables import read_raw_delivery, read_table

MIXED_DATE_FORMATS = ("yyyy-M-d", "yyyy-M-d HH:mm:ss", "d/M/yyyy")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bulk delivery, write it as a snapshot and return the written rows."""
    clean_df = cleaning.clean_transactions(read_raw_delivery(spark, data_dir))
    path = snapshots.write_snapshot(clean_df, work_folder(spark, "processed"))
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on the bulk delivery's CSV files and return the run report."""
    return run_load(
        spark, _prepare_raw_folder(spark, data_dir), work_folder(spark, "processed")
    ).as_frame(spark)


def load_with_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk delivery's CSV files, also accepting timestamps and day-first dates, and return the snapshot."""
    raw_folder = _prepare_raw_folder(spark, data_dir)
    processed_folder = work_folder(spark, "processed")
    report = run_load(
        spark, raw_folder, processed_folder, date_formats=MIXED_DATE_FORMATS
    )
    return spark.read.schema(CLEAN_SCHEMA).parquet(report.output_path)


def load_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk delivery's CSV files, publish the views and return the four business metrics."""
    catalog.create_namespace(spark, location=work_folder(spark, "namespace"))
    catalog.load_and_publish(
        spark, _prepare_raw_folder(spark, data_dir), work_folder(spark, "processed")
    )
    return catalog.query_business_metrics(spark)


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: load, abort a second run while writing its last row, rerun it and count copies."""
    raw_folder = _prepare_raw_folder(spark, data_dir)
    processed_folder = work_folder(spark, "processed")
    run_load(spark, raw_folder, processed_folder)
    loaded_df = snapshots.read_snapshots(spark, processed_folder)
    (last_id,) = loaded_df.select(
        F.max_by("transaction_id", F.struct(*BOOKING_ORDER))
    ).first()
    try:
        run_load(
            spark,
            raw_folder,
            processed_folder,
            stop_if=F.col("transaction_id") == last_id,
        )
    except (PySparkException, Py4JJavaError) as error:
        if snapshots.STOP_MESSAGE not in str(error):
            raise
    run_load(spark, raw_folder, processed_folder)

    committed_df = snapshots.read_snapshots(spark, processed_folder)
    return deduplicate_with_counts(committed_df).select(
        *CLEAN_COLUMNS, total_value(), "copies"
    )


def read_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable landed files, mapping columns by header name."""
    return landed.extract_file_records(
        deliveries.validate_deliveries(_read_deliveries(spark, data_dir))
    )


def delivery_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files that are unreadable or have missing or unexpected columns."""
    return landed.find_schema_issues(
        landed.inspect_files(
            repartition_for_parallelism(
                _read_deliveries(spark, data_dir), "delivery_id"
            )
        )
    )


def delivery_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed delivery independently and report its row counts or failure."""
    return deliveries.load_deliveries(
        _read_deliveries(spark, data_dir), work_folder(spark, "loaded")
    )


def backfill_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated table from the full archive of landed deliveries."""
    return deliveries.backfill(
        _read_deliveries(spark, data_dir), work_folder(spark, "backfill")
    )["curated"]


def _prepare_raw_folder(spark: SparkSession, data_dir: str) -> str:
    folder = work_folder(spark, "raw")
    write_raw_folder(read_raw_delivery(spark, data_dir), folder)
    return folder


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")
