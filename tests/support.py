"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.schema import SNAPSHOT_SCHEMA, SOURCES, Delivery
from tests.awkward import ARROW_SCHEMAS


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_records(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def read_parquet_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_duckdb_records(data_dir, sql):
    with duckdb.connect() as connection:
        for table in ARROW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_records(actual, expected, abs_tol=1e-9):
    """Assert that records match, checking column order but not row order. Floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name], abs_tol)
            for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(record):
    return repr([value for value in record.values() if not isinstance(value, float)])


def _values_match(actual, expected, abs_tol):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)


def make_snapshot_row(transaction_id, day=1, run=1, **changes):
    """Build a synthetic snapshot row: by default an approved buy dated January `day`, loaded on March `run`, 2024."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "transaction_date": day if isinstance(day, date) else date(2024, 1, day),
        "transaction_amount": 10.0,
        "transaction_status": "approved",
        "transaction_type": "buy",
        "qtty": 1.0,
        "price": 5.0,
        "customer_name": "Test Customer",
        "customer_email": None,
        "run_at": datetime(2024, 3, run, 2, 30),
    } | changes


def create_snapshot_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, ARROW_SCHEMAS["snapshot_rows"]), SNAPSHOT_SCHEMA
    )


def write_snapshot_file(output_dir, file_name, rows):
    """Write a snapshot as a single Parquet file."""
    Path(output_dir).mkdir(exist_ok=True)
    table = pa.Table.from_pylist(rows, ARROW_SCHEMAS["snapshot_rows"]).drop_columns(
        "run_at"
    )
    pq.write_table(table, f"{output_dir}/{file_name}")


def create_raw_df(spark, source, rows):
    """Create a raw DataFrame from tuples of strings, assigning line numbers in input order."""
    records = [
        {"line_no": line_no, **dict(zip(source.fields, fields))}
        for line_no, fields in enumerate(rows, 1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, ARROW_SCHEMAS[f"raw_{source.name}"])
    )


def make_delivery(spark, headers=(), details=(), customers=()):
    return Delivery(
        *(
            create_raw_df(spark, source, rows)
            for source, rows in zip(SOURCES, (headers, details, customers))
        )
    )


def inject_task_failure(df, transaction_id):
    """Return the same rows, but fail any task that evaluates the given transaction's amount."""
    failure_expr = F.when(
        F.col("transaction_id") == transaction_id,
        F.raise_error(F.lit("stopped by the test")),
    )
    return df.withColumn(
        "transaction_amount", failure_expr.otherwise(F.col("transaction_amount"))
    )
