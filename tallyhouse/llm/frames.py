"""DataFrame helpers shared by several operators."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.text import CHUNK_BYTES, chunks
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.session import default_settings, work_folder
from tallyhouse.sources.folders import write_table

MAX_CLASSES = 1_000
BATCH_BYTES = 1 << 22

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def add_computed_columns(
    df: DataFrame, input_col: str, compute: Callable[[pa.Array], dict], ddl: str
) -> DataFrame:
    """Add the columns declared in `ddl` without a shuffle, replacing existing columns of the same names.

    `compute` receives the strings in `input_col` in size-bounded chunks and returns the values of each new column.
    """
    _limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(texts[chunk]), schema=arrow_schema)
            for chunk in chunks(texts)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    # Mark the UDF as nondeterministic so Catalyst doesn't evaluate it again for a filter on its result.
    compute_udf = F.arrow_udf(compute_batch, schema).asNondeterministic()
    result_col = temp_column_name()
    computed_df = df.withColumn(
        result_col, compute_udf(F.col(input_col).cast("string"))
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each size-bounded chunk of `df` to any number of rows with schema `ddl`. Requires a `text` column."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], chunk_bytes):
                yield pa.record_batch(compute(batch[chunk]), schema=arrow_schema)

    return df.withColumn("text", F.col("text").cast("string")).mapInArrow(
        compute_batches, schema
    )


def temp_column_name() -> str:
    """Return a unique column name that won't collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Build a non-null join key that identifies a row by its `doc_id` and `text`."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def sample_excerpt(text: Column, length: Column) -> Column:
    """Extract a training sample of up to `length` characters, at an offset derived from the text's hash."""
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return F.substring(text, (start + 1).cast("int"), length.cast("int"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in the shared work folder so it survives executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    with default_settings(spark, _MATERIALIZE_CONF):
        return write_table(df, work_folder(spark, purpose))


def aggregate_by_class(df: DataFrame, label_col: str, agg_expr: Column) -> dict:
    """Aggregate by non-null label. Raise if there are over MAX_CLASSES labels, which suggests the wrong column."""
    rows = (
        df.where(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(agg_expr)
        .orderBy(label_col)
        .take(MAX_CLASSES + 1)
    )
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")
    return dict(rows)


def sample_per_class(df: DataFrame, label_col: str, value_col: str, size: int) -> dict:
    """For each non-null label, up to `size` distinct values: those of the smallest hashes, in that order.

    A hash threshold first thins each class to a few times `size`, so a large class never gathers in one task.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(value_col), 11) / float(1 << 53)
    counts = aggregate_by_class(df, label_col, F.approx_count_distinct(value_col))
    if not counts:
        return {}
    rates = [(2 * size + 50) / max(count, 1) for count in counts.values()]
    rate = F.map_from_arrays(F.lit(list(counts)), F.lit(rates))[F.col(label_col)]
    sampled_df = (
        df.where(F.col(value_col).isNotNull() & (unit_hash < rate))
        .select(label_col, value_col)
        .distinct()
    )
    samples = {}
    for row in sorted(
        top_n_per_key(sampled_df, [label_col], [unit_hash, value_col], size).collect(),
        key=lambda row: row["rank"],
    ):
        samples.setdefault(row[label_col], []).append(row[value_col])
    return dict(sorted(samples.items()))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at BATCH_BYTES, unless the session already sets a limit.

    Spark's default suits short rows. With documents, the copies of one batch use hundreds of MB of off-heap memory.
    The setting is read at execution time, so it must remain set after this call.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)
