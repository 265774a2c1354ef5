"""The SQL layer: persistent views over the processed folder, for SQL clients and BI tools.

The views are defined in `sql/`. They use no Python, so any session that shares the catalog can query
them. Every query lists the folder again, so new snapshots are visible without a refresh.
"""

from collections.abc import Sequence
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.average_cost import register_cost_function
from tallyhouse.functions.fields import DATE_FORMATS
from tallyhouse.jobs.load import RunReport, run_load
from tallyhouse.plans.reports import top_customer
from tallyhouse.schema import BOOKING_ORDER
from tallyhouse.session import parallel_map, get_state_partition_count
from tallyhouse.sources import folders, snapshots
from tallyhouse.sources.raw_files import FILE_NAMES

DEFAULT_NAMESPACE = "tallyhouse"

RAW_VIEW = "transactions_raw"
CURATED_VIEW = "v_transactions"
APPROVED_VIEW = "v_aprovadas_por_mes"
VOLUMES_VIEW = "v_top_cliente_3m"
REJECTIONS_VIEW = "v_media_rejeicoes_mes"
LEDGER_VIEW = "v_preco_medio_estoque"
BUSINESS_VIEWS = (APPROVED_VIEW, VOLUMES_VIEW, REJECTIONS_VIEW, LEDGER_VIEW)
VIEWS = (RAW_VIEW, CURATED_VIEW, *BUSINESS_VIEWS)

LEDGER_BLOCK_ROWS = 1_000_000


def create_namespace(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, location: str | None = None
) -> None:
    """Create the namespace if it doesn't exist. The location defaults to the catalog's warehouse directory."""
    location_clause = f"LOCATION {location!r}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}")


def publish_views(
    spark: SparkSession,
    processed_folder: str,
    namespace: str = DEFAULT_NAMESPACE,
    ledger_block_rows: int = LEDGER_BLOCK_ROWS,
) -> None:
    """Create or replace the six views and the cost function, creating the namespace if needed.

    A missing folder raises FileNotFoundError, and an empty one produces empty views. The ledger view splits days
    with more than `ledger_block_rows` rows into blocks based on the current data, and embeds this session's shuffle
    partition count. Both settings affect only performance.
    """
    snapshots.validate_folder(spark, processed_folder)
    snapshots.write_schema_metadata(spark, processed_folder)
    location = folders.qualify_path(spark, processed_folder).replace("`", "``")
    prefix_length = estimate_prefix_length(
        snapshots.read_snapshots(spark, processed_folder), ledger_block_rows
    )
    # If days aren't split, each block is one day, so both levels have the same summaries and opening balances.
    levels = (
        {"per_day": "day", "per_block": "block"}
        if prefix_length
        else {"per_day": "block", "per_block": "day"}
    )
    block_params = {
        "id_prefix": prefix_length,
        "partitions": get_state_partition_count(spark),
        **levels,
    }

    def render_sql(name: str) -> str:
        template = files(__package__).joinpath("sql", f"{name}.sql").read_text()
        return template.format(namespace=namespace, folder=location, **block_params)

    def create_view(view: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS\n{render_sql(view)}")

    create_namespace(spark, namespace)
    register_cost_function(spark, namespace)
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {namespace}.fn_running_costs\n{render_sql('fn_running_costs')}"
    )
    with snapshots.limit_listing_parallelism(spark):
        parallel_map(spark, create_view, (RAW_VIEW, CURATED_VIEW))
        parallel_map(spark, create_view, BUSINESS_VIEWS)


def estimate_prefix_length(snapshot_df: DataFrame, block_rows: int) -> int:
    """Estimate from a sample the ID prefix length that splits each day into blocks of about `block_rows` rows."""
    sample_modulus = max(block_rows // 100, 1)
    sample_df = (
        snapshot_df.select(*BOOKING_ORDER)
        .filter(F.pmod(F.xxhash64("transaction_id"), sample_modulus) == 0)
        .distinct()
    )
    lengths_df = sample_df.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.length("transaction_id")))
    )
    block_counts_df = lengths_df.groupBy(
        "length", "transaction_date", F.left("transaction_id", "length")
    ).count()
    return (
        block_counts_df.filter(F.col("count") * sample_modulus > block_rows)
        .select(F.zeroifnull(F.max("length") + 1))
        .first()[0]
    )


def get_catalog_info(spark: SparkSession) -> dict:
    """Return the current catalog's name and implementation, and whether it persists beyond this process."""
    name = spark.catalog.currentCatalog()
    implementation = spark.conf.get("spark.sql.catalogImplementation")
    plugin = spark.conf.get(f"spark.sql.catalog.{name}", None)
    return {
        "name": name,
        "implementation": plugin or implementation,
        "outlives_process": (plugin or implementation) != "in-memory",
    }


def register_temp_view(df: DataFrame, view: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view and return that view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.table(view)


def load_and_publish(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    namespace: str = DEFAULT_NAMESPACE,
    file_names: Sequence[str] = FILE_NAMES,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> RunReport:
    """Load a delivery and then publish the views. If a step fails, its error propagates and later steps don't run."""
    report = run_load(spark, raw_folder, processed_folder, file_names, date_formats)
    publish_views(spark, processed_folder, namespace)
    return report


def describe_views(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return the row count and sorted column names of each published view."""

    def describe_view(view: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(view).alias("relation_name"),
            F.count("*").alias("row_count"),
            F.lit(sorted(df.columns)).alias("column_names"),
        )

    return reduce(
        DataFrame.unionByName, map(describe_view, VIEWS, _open(spark, namespace, VIEWS))
    )


def query_business_metrics(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Query the four business metrics from the published views."""
    approved_df, volumes_df, rejections_df, ledger_df = _open(
        spark, namespace, BUSINESS_VIEWS
    )
    closing_df = ledger_df.agg(
        F.count("*").alias("movements"),
        F.max(F.struct(*BOOKING_ORDER, "preco_medio")).alias("last"),
    )

    def select_metric(
        df: DataFrame, metric_name: str, *metric_cols: Column | str
    ) -> DataFrame:
        return df.select(F.lit(metric_name), *metric_cols).toDF(
            "question", "item", "total", "figure"
        )

    metric_dfs = (
        select_metric(
            approved_df, "approved_by_month", "mes", "total_aprovadas", "valor_total"
        ),
        select_metric(
            top_customer(volumes_df),
            "top_customer_3m",
            "customer_id",
            "total_transacoes",
            "volume_total",
        ),
        select_metric(
            rejections_df,
            "mean_monthly_rejections",
            F.lit("all"),
            F.lit(None),
            "media_rejeicoes_por_mes",
        ),
        select_metric(
            closing_df.dropna(),
            "inventory_cost_ledger",
            "last.transaction_id",
            "movements",
            "last.preco_medio",
        ),
    )
    return reduce(DataFrame.unionByName, metric_dfs)


def _open(spark: SparkSession, namespace: str, views: Sequence[str]) -> list[DataFrame]:
    with snapshots.limit_listing_parallelism(spark):
        return parallel_map(
            spark, lambda view: spark.table(f"{namespace}.{view}"), views
        )
