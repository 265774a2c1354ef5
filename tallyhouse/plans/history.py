"""Transaction change history across runs, derived from the snapshots.

A transaction appears at most once per run, so a window partitioned by id never has more rows than there are runs.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between, month_key, snapshot_name
from tallyhouse.operators import tallies
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.versioning import drop_unchanged_rows, versions
from tallyhouse.plans.curated import DEDUP_ORDER, has_status, latest_date
from tallyhouse.schema import APPROVED, CONTACT_COLUMNS, PENDING, TRADE_FIELDS

LATE_AFTER_DAYS = 7
# Inclusive upper bound, in days, of each age band of the pending backlog.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}
OLDEST_BAND = "366+"


def snapshot_inventory(snapshot_rows: DataFrame) -> DataFrame:
    """Summarise each run: row count, new transaction ids and rows contributed to the curated table."""
    transaction_window = Window.partitionBy("transaction_id")
    precedence = F.struct(*DEDUP_ORDER)
    flagged_rows = snapshot_rows.withColumns(
        {
            "is_new": F.col("run_at") == F.min("run_at").over(transaction_window),
            "counts": precedence == F.min(precedence).over(transaction_window),
        }
    )
    run_stats = flagged_rows.groupBy("run_at").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_new").alias("new_transactions"),
        F.count_if("counts").alias("curated_rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return run_stats.select(
        "run_at",
        snapshot_name(F.col("run_at")).alias("snapshot_name"),
        *run_stats.columns[1:],
    )


def snapshot_diff(snapshot_rows: DataFrame) -> DataFrame:
    """Count the ids added, dropped, changed and unchanged since the previous run, for every run except the first.

    Each row is compared with the previous record for its id, from any earlier run, which avoids joining snapshots.
    """
    values = F.col("values")
    row_diffs = snapshot_rows.withColumn(
        "values", F.struct(*TRADE_FIELDS, *CONTACT_COLUMNS)
    ).select(
        "run_at",
        F.lag("run_at").over(_transaction_history_window()).alias("last_seen"),
        (values != F.lag(values).over(_transaction_history_window())).alias("differs"),
    )
    counts_by_last_seen = row_diffs.groupBy("run_at", "last_seen").agg(
        F.count("*").alias("ids"), F.count_if("differs").alias("changed")
    )
    run_stats = counts_by_last_seen.groupBy("run_at").agg(
        F.sum("ids").alias("size"),
        F.max(F.struct("last_seen", "ids", "changed")).alias("nearest"),
    )

    run_window = Window.orderBy("run_at")
    run_pairs = run_stats.withColumns(
        {
            "previous_run_at": F.lag("run_at").over(run_window),
            "previous_size": F.lag("size").over(run_window),
        }
    )
    has_overlap = F.col("nearest.last_seen") == F.col("previous_run_at")
    shared_count, changed_count = (
        F.when(has_overlap, F.col("nearest")[name]).otherwise(0)
        for name in ("ids", "changed")
    )
    return run_pairs.filter(F.col("previous_run_at").isNotNull()).select(
        "run_at",
        "previous_run_at",
        (F.col("size") - shared_count).alias("added"),
        (F.col("previous_size") - shared_count).alias("dropped"),
        changed_count.alias("changed"),
        (shared_count - changed_count).alias("unchanged"),
    )


def transaction_versions(snapshot_rows: DataFrame) -> DataFrame:
    """Build the audit history of each transaction. Name and email changes don't create a new version."""
    return versions(snapshot_rows, "transaction_id", TRADE_FIELDS)


def contact_history(snapshot_rows: DataFrame) -> DataFrame:
    """Build each customer's name and email history from their first transaction in each run."""
    contacts = first_per_key(
        snapshot_rows, ["customer_id", "run_at"], ["transaction_id"]
    )
    return versions(contacts, "customer_id", CONTACT_COLUMNS)


def find_unapplied_corrections(snapshot_rows: DataFrame) -> DataFrame:
    """Find transactions whose latest record differs from the curated record."""
    record = F.struct(*TRADE_FIELDS)
    record_pairs = snapshot_rows.groupBy("transaction_id").agg(
        F.min_by(record, F.struct(*DEDUP_ORDER)).alias("curated"),
        F.max_by(record, "run_at").alias("latest"),
        F.max("run_at").alias("latest_run_at"),
    )
    curated = F.col("curated")
    latest = F.col("latest")
    changed_fields = (
        F.when(curated[field] != latest[field], field) for field in TRADE_FIELDS
    )
    return record_pairs.filter(curated != latest).select(
        "transaction_id",
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        curated["transaction_status"].alias("curated_status"),
        latest["transaction_status"].alias("latest_status"),
        curated["transaction_amount"].alias("curated_amount"),
        latest["transaction_amount"].alias("latest_amount"),
        "latest_run_at",
    )


def status_transitions(snapshot_rows: DataFrame) -> DataFrame:
    """Count status transitions per run month, with the mean and maximum days spent in the previous status."""
    status_changes = drop_unchanged_rows(
        snapshot_rows, "transaction_id", ["transaction_status"]
    )
    transitions = status_changes.select(
        month_key("run_at").alias("mes"),
        F.lag("transaction_status")
        .over(_transaction_history_window())
        .alias("from_status"),
        F.col("transaction_status").alias("to_status"),
        days_between(
            F.lag("run_at").over(_transaction_history_window()), "run_at"
        ).alias("wait"),
    )
    return (
        transitions.filter(F.col("from_status").isNotNull())
        .groupBy("mes", "from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.avg("wait").alias("mean_wait_days"),
            F.max("wait").alias("max_wait_days"),
        )
    )


def late_arrivals(snapshot_rows: DataFrame) -> DataFrame:
    """Summarise, per month, the delay in days between a transaction's date and its first snapshot.

    Delays are whole days, so exact percentiles can be computed from a small histogram.
    """
    arrivals = first_per_key(snapshot_rows, ["transaction_id"], ["run_at"])
    histogram = arrivals.groupBy(
        month_key("transaction_date").alias("mes"),
        days_between("transaction_date", "run_at").alias("delay"),
    ).count()
    month_window = Window.partitionBy("mes")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(month_window.orderBy("delay")),
            "total": F.sum("count").over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("delay"))
        )

    return cumulative.groupBy("mes").agg(
        F.sum("count").alias("transactions"),
        F.sum(
            F.when(F.col("delay") > LATE_AFTER_DAYS, F.col("count")).otherwise(0)
        ).alias("late"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max("delay").alias("max_days"),
    )


def pending_ageing(snapshot_rows: DataFrame) -> DataFrame:
    """Group transactions whose latest record is pending into age bands, as of the latest run date."""
    pending = first_per_key(
        snapshot_rows, ["transaction_id"], [F.desc("run_at")]
    ).filter(has_status(PENDING))
    with_age = pending.withColumn(
        "age", days_between("transaction_date", latest_date(snapshot_rows, "run_at"))
    )
    band_exprs = (
        F.when(F.col("age") <= max_age, band) for band, max_age in AGE_BANDS.items()
    )
    return with_age.groupBy(
        F.coalesce(*band_exprs, F.lit(OLDEST_BAND)).alias("age_band")
    ).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("transaction_amount").alias("amount"),
        F.min("transaction_date").alias("oldest_date"),
    )


def rows_that_ever_counted(snapshot_rows: DataFrame) -> DataFrame:
    """Return rows that were curated as of their own run: an id's first record, or one dated before all prior ones.

    No other row can appear in the curated table, however many of the latest runs are rolled back.
    """
    preceding_window = _transaction_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_outranked = F.col("transaction_date") >= F.min("transaction_date").over(
        preceding_window
    )
    return (
        snapshot_rows.withColumn("counted", ~is_outranked.eqNullSafe(True))
        .filter("counted")
        .drop("counted")
    )


def monthly_restatements(snapshot_rows: DataFrame) -> DataFrame:
    """Compute each run's changes to the monthly approved report and the resulting totals."""
    replaced_at = F.lead("run_at").over(_transaction_history_window())
    approved = (
        rows_that_ever_counted(snapshot_rows)
        .withColumn("replaced_at", replaced_at)
        .filter(has_status(APPROVED))
    )
    events = approved.select(
        month_key("transaction_date").alias("mes"),
        "transaction_amount",
        F.stack(
            F.lit(2), F.col("run_at"), F.lit(1), F.col("replaced_at"), F.lit(-1)
        ).alias("run_at", "sign"),
    ).filter(F.col("run_at").isNotNull())

    sign = F.col("sign")
    deltas = (
        tallies.to_signed_tallies(
            events, ["mes", "run_at", sign], "transaction_amount", sign
        )
        .groupBy("mes", "run_at", "magnitude")
        .agg(
            F.count_if(sign > 0).alias("added"),
            F.count_if(sign < 0).alias("removed"),
            F.sum("entries").alias("entries"),
            F.sum("scaled_sum").alias("scaled_sum"),
        )
    )
    return (
        tallies.accumulate_tallies(deltas, "mes", "run_at")
        .groupBy("run_at", "mes")
        .agg(
            F.sum("added").alias("added"),
            F.sum("removed").alias("removed"),
            tallies.total_count().alias("total_aprovadas"),
            tallies.total_amount().alias("valor_total"),
        )
    )


def preview_load_impact(
    snapshot_rows: DataFrame, incoming_rows: DataFrame
) -> DataFrame:
    """Dry-run a load of cleaned rows, returning the approved report's before and after totals for affected months."""
    columns = (
        "transaction_id",
        "transaction_date",
        "transaction_status",
        "transaction_amount",
    )
    all_rows = snapshot_rows.select(*columns, "run_at").unionByName(
        incoming_rows.select(*columns), allowMissingColumns=True
    )
    record = F.struct(*columns[1:])
    is_loaded = F.col("run_at").isNotNull()
    record_pairs = all_rows.groupBy("transaction_id").agg(
        F.min_by(record, F.when(is_loaded, F.struct(*DEDUP_ORDER))).alias("before"),
        F.min_by(record, F.struct("transaction_date", ~is_loaded, "run_at")).alias(
            "after"
        ),
    )
    flagged_pairs = record_pairs.withColumn(
        "changes", ~F.col("before").eqNullSafe(F.col("after"))
    )
    unpivoted = flagged_pairs.unpivot(
        "changes", ["before", "after"], "side", "copy"
    ).select("changes", "side", "copy.*")

    def build_aggregates(side: str) -> tuple[Column, Column]:
        amount = F.when(F.col("side") == side, F.col("transaction_amount"))
        return F.count(amount).alias(f"count_{side}"), F.zeroifnull(
            F.sum(amount)
        ).alias(f"amount_{side}")

    by_month = unpivoted.filter(has_status(APPROVED)).groupBy(
        month_key("transaction_date").alias("mes")
    )
    comparison = by_month.agg(
        *build_aggregates("before"),
        *build_aggregates("after"),
        F.bool_or("changes").alias("changes"),
    )
    return comparison.filter("changes").drop("changes")


def _transaction_history_window() -> WindowSpec:
    return Window.partitionBy("transaction_id").orderBy("run_at")
