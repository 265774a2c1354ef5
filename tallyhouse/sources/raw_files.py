"""Read and write the raw folder, which holds the three CSV files of one delivery.

Each may be a single file or a folder of part files with the same header. Part files are read in file name order.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.fields import null_if_missing
from tallyhouse.schema import CLEAN_COLUMNS, SOURCES, Delivery, DeliveryError, Source
from tallyhouse.session import parallel_map
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import UnclosedQuoteError, cell_at, read_records
from tallyhouse.sources.snapshots import COMPACTED_RUN_COLUMN, SNAPSHOT

FILE_NAMES = ("headers.csv", "details.csv", "customers.csv")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RESERVED_COLUMNS = (
    "",
    *CLEAN_COLUMNS,
    "line_no",
    "_rank",
    "_slice",
    "_metadata",
    SNAPSHOT,
    COMPACTED_RUN_COLUMN,
)


def read_raw_folder(
    spark: SparkSession, folder: str, file_names: Sequence[str] = FILE_NAMES
) -> Delivery:
    """Read headers, details and customers by exact column name, adding a `line_no` that preserves file order.

    If a column name is duplicated, the first occurrence is used as the field. An extra column whose name collides
    with another (case-insensitively) is suffixed with its source name: `Price` in details becomes `Price_details`.

    Raises DeliveryError if a file is missing, lacks a required column, has an unclosed quote, has a record with more
    fields than its header, or has part files with different headers.
    """
    paths = [f"{folder}/{name}" for name in file_names]
    return Delivery(
        *parallel_map(
            spark, lambda source, path: _read_file(spark, source, path), SOURCES, paths
        )
    )


def write_raw_folder(
    delivery: Delivery, folder: str, file_names: Sequence[str] = FILE_NAMES
) -> None:
    """Write a delivery as CSV in `line_no` order, with every value unchanged."""

    def write_csv(records: DataFrame, name: str) -> None:
        records.orderBy("line_no").drop("line_no").write.csv(
            f"{folder}/{name}", quoteAll=True, **_CSV_OPTIONS
        )

    parallel_map(delivery.headers.sparkSession, write_csv, delivery, file_names)


def _read_file(spark: SparkSession, source: Source, path: str) -> DataFrame:
    def build_error(reason: str) -> DeliveryError:
        return DeliveryError(f"The {source.name} file {reason}: {path}")

    if not folders.exists(spark, path):
        raise build_error("is missing")
    try:
        records = read_records(spark, path)
    except UnclosedQuoteError as error:
        raise build_error("leaves a quote open") from error

    aggregates = (
        F.min("row").alias("first"),
        F.max("row").alias("last"),
        F.max("width").alias("width"),
    )
    splits = records.groupBy("file", "split").agg(*aggregates).collect()
    is_header = F.col("row").isin(
        *{split.file: split.first for split in sorted(splits, reverse=True)}.values()
    )
    header, *other_headers = [
        row.cells for row in records.filter(is_header).collect()
    ] or [[]]
    if any(other != header for other in other_headers):
        raise build_error("has parts with different header lines")
    source.check_columns(header)
    if any(split.width > len(header) for split in splits):
        raise build_error("has a record with more fields than its header")

    cells = (
        (name, cell_at(index))
        for index, name in enumerate(_resolve_column_names(source, header))
    )
    columns = [
        (cell if name in source.fields else null_if_missing(cell)).alias(name)
        for name, cell in cells
    ]
    return _with_line_numbers(records.filter(~is_header), splits).select(
        *columns, "line_no"
    )


def _with_line_numbers(records: DataFrame, splits: list[Row]) -> DataFrame:
    """Add a global `line_no` across all splits, so that shuffles and sorts don't need to include file names."""
    offsets, row_count = [], 0
    for split in sorted(splits):
        offsets.append(
            {"file": split.file, "split": split.split, "shift": row_count - split.first}
        )
        row_count += split.last - split.first + 1
    offsets_df = F.broadcast(
        records.sparkSession.createDataFrame(pa.Table.from_pylist(offsets))
    )
    return records.join(offsets_df, ["file", "split"]).withColumn(
        "line_no", F.col("row") + F.col("shift")
    )


def _resolve_column_names(source: Source, header: list[str]) -> list[str]:
    names, used_names = [], set(_RESERVED_COLUMNS)
    for index, name in enumerate(header):
        is_field = name in source.fields and header.index(name) == index
        while not is_field and name.lower() in used_names:
            name = f"{name}_{source.name}"
        names.append(name)
        used_names.add(name.lower())
    return names
