"""Deduplicate overlapping snapshots into one row per transaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal, in_date_range
from tallyhouse.operators.bloom import bloom_prefilter
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.schema import CLEAN_COLUMNS
from tallyhouse.session import checkpoint

# Keep each transaction's earliest-dated record, breaking ties by earliest load time.
DEDUP_ORDER = ("transaction_date", "run_at")


def deduplicate_transactions(snapshot_rows: DataFrame) -> DataFrame:
    """Keep the first record per transaction by `DEDUP_ORDER`, with all its columns."""
    return first_per_key(snapshot_rows, ["transaction_id"], DEDUP_ORDER)


def deduplicate_with_counts(snapshot_rows: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_transactions` and add each transaction's record count as `copies`.

    Optimised for heavily overlapping snapshots: records are ranked and counted using only id, date and run. A
    (date, run) group skips the shuffle if all its rows are retained and have the same record count, and is dropped
    if none is retained. Only the remaining groups shuffle full rows. Broadcasts hold at most one row per group.
    """
    keyed_rows = snapshot_rows.withColumn("_run_day", F.struct(*DEDUP_ORDER))
    # Use the deduplication order so that counting and ranking share one sort.
    dedup_window = Window.partitionBy("transaction_id").orderBy(*DEDUP_ORDER)
    record_count = F.count("*").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    retained_keys = deduplicate_transactions(
        snapshot_rows.select(
            "transaction_id", *DEDUP_ORDER, record_count.alias("copies")
        )
    )
    retained_keys = retained_keys.select(
        "transaction_id", F.struct(*DEDUP_ORDER).alias("_run_day"), "copies"
    )

    group_sizes = keyed_rows.groupBy("_run_day").agg(F.count("*").alias("size"))
    agg_exprs = (
        F.count("*").alias("chosen"),
        F.min("copies").alias("least"),
        F.max("copies").alias("most"),
    )
    is_uniform = (F.col("chosen") == F.col("size")) & (F.col("least") == F.col("most"))
    group_stats = (
        retained_keys.groupBy("_run_day").agg(*agg_exprs).join(group_sizes, "_run_day")
    )
    uniform_groups = F.broadcast(
        group_stats.filter(is_uniform).select("_run_day", F.col("most").alias("copies"))
    )
    mixed_groups = F.broadcast(group_stats.filter(~is_uniform).select("_run_day"))

    # Wrap the join keys in a struct to make the join null-safe.
    join_key = F.struct("transaction_id", "_run_day").alias("_copy")
    mixed_keys = retained_keys.join(mixed_groups, "_run_day", "left_semi").select(
        join_key, "copies"
    )
    mixed_rows = deduplicate_transactions(
        keyed_rows.join(mixed_groups, "_run_day", "left_semi")
        .select("*", join_key)
        .join(mixed_keys, "_copy")
    )
    return (
        keyed_rows.join(uniform_groups, "_run_day")
        .unionByName(mixed_rows.drop("_copy"))
        .drop("_run_day")
    )


def total_value() -> Column:
    """Return quantity times price. This is unrelated to `transaction_amount`, which the reports sum."""
    return (F.col("qtty") * F.col("price")).alias("total_value")


def curate(snapshot_rows: DataFrame) -> DataFrame:
    """Build the curated table: deduplicated transactions with the ten clean columns and `total_value`."""
    return deduplicate_transactions(snapshot_rows).select(*CLEAN_COLUMNS, total_value())


def curate_between(
    snapshot_rows: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the curated rows dated from `start` to `end`.

    Catalyst can't push a date filter below the deduplication, but it is safe to do so manually: a record dated
    after the range never outranks one inside it, and one dated before only excludes its id. Both bounds are
    therefore pushed down to the scan, and only ids are read from the earlier history. A Bloom filter on the in-range
    ids drops most of the earlier ids before the shuffle.
    """
    in_range_rows = snapshot_rows.filter(
        in_date_range(F.col("transaction_date"), start, end)
    )
    if start is None:
        return curate(in_range_rows)
    earlier_ids = snapshot_rows.filter(~is_on_or_after(start)).select("transaction_id")
    return curate(in_range_rows).join(
        bloom_prefilter(earlier_ids, in_range_rows.select("transaction_id")),
        "transaction_id",
        "left_anti",
    )


def curate_last_months(
    snapshot_rows: DataFrame, months: int, columns: Sequence[str]
) -> DataFrame:
    """Checkpoint and return `columns` of the curated rows covering a trailing period. Older rows may be omitted.

    The period is initially anchored on the latest date across all snapshot rows. If deduplication removes that
    record, the start is recomputed from the curated rows found so far and a second pass reads the corrected period.
    """
    start = get_period_start(snapshot_rows, months)
    while True:
        recent_rows = checkpoint(curate_between(snapshot_rows, start).select(*columns))
        actual_start = get_period_start(recent_rows, months)
        if start in (actual_start, None):
            return recent_rows
        start = actual_start


def get_period_start(df: DataFrame, months: int) -> date | None:
    """Return the date `months` months before the latest transaction date, or None if `df` is empty."""
    return df.select(F.add_months(F.max("transaction_date"), -months)).first()[0]


def get_earliest_date(df: DataFrame) -> date | None:
    return df.select(F.min("transaction_date")).first()[0]


def is_on_or_after(start: date | None) -> Column:
    """Check whether a row is dated on or after `start`. None matches no rows."""
    return F.col("transaction_date") >= date_literal(start)


def has_status(status: str) -> Column:
    return F.col("transaction_status") == status


def latest_date(df: DataFrame, date_column: str = "transaction_date") -> Column:
    """Return the latest date as a scalar subquery. Trailing periods are anchored on it rather than on today."""
    return df.select(F.max(date_column)).scalar()
