"""Synthetic text generators and DataFrame helpers for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key row rank count value label score spans redacted length piece offset window shingles set_id component_id "
    "n_words kept host path verdict language class template"
).split()


def create_df(spark, ddl, rows, num_partitions=3):
    """Create a DataFrame from tuples and a DDL schema, repartitioned into `num_partitions` partitions."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).repartition(num_partitions)


def create_documents_df(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts using their index as the doc_id."""
    rows = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def generate_words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    return " ".join(generate_words(num_words, seed))


def query_duckdb_rows(data_dir, table, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return sorted(connection.sql(sql).fetchall())
