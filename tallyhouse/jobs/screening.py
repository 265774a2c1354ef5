"""Screen a delivery for previously loaded transactions without rescanning the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import bloom
from tallyhouse.plans.cleaning import parse_records
from tallyhouse.schema import HEADERS
from tallyhouse.sources.versioned import read_published, replace_table


def write_loaded_ids_filter(snapshot_rows: DataFrame, folder: str) -> None:
    """Publish a Bloom filter of all loaded transaction ids, using about two bytes per id."""
    approx_id_count = snapshot_rows.select(
        F.approx_count_distinct("transaction_id")
    ).first()[0]
    replace_table(
        bloom.build_bloom_filter(snapshot_rows, "transaction_id", approx_id_count),
        folder,
    )


def flag_possibly_loaded_ids(headers: DataFrame, folder: str) -> DataFrame:
    """Count header rows per transaction id and flag ids that may already be loaded, with no false negatives."""
    id_counts = (
        parse_records(headers, HEADERS)
        .groupBy("transaction_id")
        .agg(F.count("*").alias("copies"))
    )
    return bloom.probe_bloom_filter(
        id_counts,
        "transaction_id",
        read_published(headers.sparkSession, folder),
        "maybe_loaded",
    )
