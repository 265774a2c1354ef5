"""Parse landed deliveries, stored as one row per delivery with the full text of its three CSV files.

Each file has its own header, so columns are resolved by name for each row. All parsing runs in the JVM.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text
from tallyhouse.functions.fields import null_if_missing
from tallyhouse.schema import (
    CLEAN_COLUMNS,
    CUSTOMERS,
    DETAILS,
    HEADERS,
    SOURCES,
    Delivery,
    Source,
)

LARGE_FILE_BYTES = 2**20


def inspect_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's column names (null if unreadable) and a `problem` column with any validation errors.

    A file is unreadable if it is null, has no header line, has an unclosed quote or has a record with more
    fields than its header.
    """
    parsed = deliveries.withColumns(
        {
            _header_column_name(s): csv_text.parse_header(F.col(_csv_column_name(s)))
            for s in SOURCES
        }
    )
    validated = parsed.withColumns(
        {
            _header_column_name(source): _parse_header_if_readable(source)
            for source in SOURCES
        }
    )
    return validated.withColumn(
        "problem",
        F.nullif(F.concat_ws("; ", *map(_file_error_message, SOURCES)), F.lit("")),
    )


def extract_file_records(inspected_df: DataFrame) -> DataFrame:
    """Return the records of all readable files, with the ten known fields as strings."""
    source_dfs = (
        _parse_file_records(inspected_df, source, CLEAN_COLUMNS) for source in SOURCES
    )
    return reduce(DataFrame.unionByName, source_dfs).drop("landed_at", "extra")


def extract_loadable_records(inspected_df: DataFrame) -> Delivery:
    """Return the records of all valid deliveries, tagged with `delivery_id`.

    Header records also include `landed_at`. Unexpected columns are preserved in a map column, such as
    `headers_extra`.
    """

    def extract_records(source: Source, *passthrough_columns: str) -> DataFrame:
        records = _parse_file_records(
            inspected_df.filter(F.col("problem").isNull()), source, source.fields
        )
        line_no = F.col("record_no").alias("line_no")
        extra = F.col("extra").alias(f"{source.name}_extra")
        return records.select(
            "delivery_id", *passthrough_columns, line_no, *source.fields, extra
        )

    return Delivery(
        extract_records(HEADERS, "landed_at"),
        extract_records(DETAILS),
        extract_records(CUSTOMERS),
    )


def header_count() -> Column:
    """Return the number of records in a delivery's headers file, provided the file is readable."""
    return (
        F.array_size(csv_text.split_records(F.col(_csv_column_name(HEADERS)))).cast(
            "long"
        )
        - 1
    )


def find_schema_issues(inspected_df: DataFrame) -> DataFrame:
    """Return one row per unreadable file, missing column or unexpected column."""
    issues = F.concat(*map(_file_schema_issues, SOURCES))
    return inspected_df.select("delivery_id", F.inline(issues))


def _csv_column_name(source: Source) -> str:
    return f"{source.name}_csv"


def _header_column_name(source: Source) -> str:
    return f"{source.name}_columns"


def _parse_header_if_readable(source: Source) -> Column:
    header = F.col(_header_column_name(source))
    return F.when(
        csv_text.is_well_formed_csv(
            F.col(_csv_column_name(source)), F.array_size(header)
        ),
        header,
    )


def _file_error_message(source: Source) -> Column:
    header = F.col(_header_column_name(source))
    missing = F.array_except(F.lit(list(source.required)), header)
    missing_message = F.concat(
        F.lit(f"the {source.name} file lacks "), F.array_join(missing, ", ")
    )
    return (
        F.when(
            F.col(_csv_column_name(source)).isNull(),
            f"the {source.name} file is missing",
        )
        .when(
            header.isNull(),
            f"the {source.name} file is empty, leaves a quote open or has an over-long record",
        )
        .when(F.array_size(missing) > 0, missing_message)
    )


def _file_schema_issues(source: Source) -> Column:
    def build_issue(name: Column, issue: str) -> Column:
        return F.struct(
            F.lit(source.name).alias("source"),
            name.alias("column_name"),
            F.lit(issue).alias("issue"),
        )

    header = F.col(_header_column_name(source))
    expected = F.lit(list(source.fields))
    missing = F.transform(
        F.array_except(expected, header), lambda name: build_issue(name, "missing")
    )
    extra = F.transform(
        F.array_except(header, expected), lambda name: build_issue(name, "extra")
    )
    unreadable = F.array(build_issue(F.lit(None).cast("string"), "unreadable"))
    return F.when(header.isNull(), unreadable).otherwise(F.concat(missing, extra))


def _parse_file_records(
    files: DataFrame, source: Source, fields: Sequence[str]
) -> DataFrame:
    """Parse readable files into one row per record, with the requested `fields` and an `extra` map of the rest."""
    header = F.col(_header_column_name(source))
    all_fields = F.array_union(F.lit(list(fields)), header)
    resolved = files.filter(header.isNotNull()).withColumns(
        {
            "offsets": F.transform(
                all_fields, lambda name: F.array_position(header, name).cast("int") - 1
            ),
            "extra_names": F.slice(all_fields, len(fields) + 1, F.array_size(header)),
        }
    )
    records = _split_records(resolved, F.col(_csv_column_name(source))).withColumn(
        "cells", csv_text.split_fields(F.col("record"))
    )
    values = F.transform(
        "offsets",
        lambda offset: null_if_missing(csv_text.unquote(F.get("cells", offset))),
    )

    # Use a generator so the values are evaluated once; a plain column would be re-evaluated in every filter.
    return records.withColumn("values", F.explode(F.array(values))).select(
        "delivery_id",
        "landed_at",
        F.lit(source.name).alias("source"),
        F.col("record_no").cast("long"),
        *(F.col("values")[index].alias(field) for index, field in enumerate(fields)),
        F.map_from_arrays(
            "extra_names", F.slice("values", len(fields) + 1, F.array_size("values"))
        ).alias("extra"),
    )


def _split_records(files: DataFrame, text: Column) -> DataFrame:
    """Return one row per `record`, skipping the header. Records from large files are repartitioned to avoid skew."""

    def explode_records(df: DataFrame) -> DataFrame:
        records = df.select(
            "*", F.posexplode(csv_text.split_records(text)).alias("record_no", "record")
        )
        return records.filter(F.col("record_no") > 0)

    is_large = F.octet_length(text) > LARGE_FILE_BYTES
    return explode_records(files.filter(~is_large)).unionByName(
        explode_records(files.filter(is_large)).repartition("record_no")
    )
