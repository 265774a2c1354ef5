"""Data quality checks that report which of a delivery's raw records the load will remove, and why."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import null_if_missing, strip_white_space
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.plans import cleaning
from tallyhouse.schema import (
    CONTACT_COLUMNS,
    CUSTOMERS,
    DETAILS,
    HEADERS,
    SOURCES,
    Delivery,
    Source,
)

REMOVAL_REASONS = (
    "missing_id",
    "no_detail",
    "duplicate",
    "missing_value",
    "bad_status",
    "bad_type",
    "not_positive",
)


def find_removed_headers(delivery: Delivery) -> DataFrame:
    """Return the raw header records removed by cleaning, each with the first applicable `reason`.

    The raw fields of the joined detail record are included so that the sender can correct either record.
    """
    return _validate_headers(delivery).filter(F.col("reason").isNotNull())


def cleaning_funnel(delivery: Delivery) -> DataFrame:
    """Return one row per cleaning rule, in the order applied, with counts of removed and remaining headers."""
    counts = _validate_headers(delivery).agg(
        F.count("*").alias("sent"),
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in REMOVAL_REASONS
        )
    )
    steps = (
        F.struct(
            F.lit(step_no).cast("long").alias("step_no"),
            F.lit(reason).alias("reason"),
            F.col(reason).alias("removed"),
            (F.col("sent") - sum(map(F.col, REMOVAL_REASONS[:step_no]))).alias(
                "remaining"
            ),
        )
        for step_no, reason in enumerate(REMOVAL_REASONS, 1)
    )
    return counts.select(F.inline(F.array(*steps)))


def _validate_headers(delivery: Delivery) -> DataFrame:
    headers = cleaning.parse_and_deduplicate(
        delivery.headers, HEADERS
    ).withColumnRenamed("line_no", "kept_line_no")
    details = cleaning.parse_and_deduplicate(
        delivery.details.withColumn("detail", F.struct(*DETAILS.fields[1:])), DETAILS
    )
    validation_results = headers.join(details, "transaction_id").select(
        "transaction_id",
        "kept_line_no",
        "detail",
        cleaning.invalid_reason().alias("verdict"),
    )
    validated = salted_lookup_join(
        delivery.headers, validation_results, ["transaction_id"], spread_by="line_no"
    )
    reason = (
        F.when(null_if_missing(F.col("transaction_id")).isNull(), "missing_id")
        .when(F.col("kept_line_no").isNull(), "no_detail")
        .when(F.col("line_no") > F.col("kept_line_no"), "duplicate")
        .otherwise(F.col("verdict"))
    )
    return validated.select(
        "line_no", *HEADERS.fields, "detail.*", reason.alias("reason")
    )


def profile_columns(delivery: Delivery) -> DataFrame:
    """Count the missing, padded, distinct and invalid values in each column of each source file."""
    return reduce(DataFrame.unionByName, map(_profile_source, delivery, SOURCES))


def _profile_source(records: DataFrame, source: Source) -> DataFrame:
    unpivoted = records.unpivot(
        [], list(source.fields), "column_name", "text"
    ).withColumn("copies", F.lit(1))
    # Add a zero-count placeholder row per field so that an empty file's fields still appear in the profile.
    placeholders = records.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(source.fields))), F.lit(None), F.lit(0)
    )
    occurrences, text = F.col("copies"), F.col("text")
    value_counts = (
        unpivoted.union(placeholders)
        .groupBy("column_name", text)
        .agg(F.sum(occurrences).alias("copies"))
    )
    is_valid = F.coalesce(
        *(
            F.when(
                F.col("column_name") == field,
                cleaning.is_valid(field, cleaning.parse_field(field, text)),
            )
            for field in source.fields
        )
    )
    return (
        value_counts.withColumn("text", null_if_missing(text))
        .groupBy(F.lit(source.table).alias("table_name"), "column_name")
        .agg(
            F.sum(occurrences).alias("records"),
            F.sum(F.when(text.isNull(), occurrences).otherwise(0)).alias("missing"),
            F.sum(
                F.when(text != strip_white_space(text), occurrences).otherwise(0)
            ).alias("padded"),
            F.count(text).alias("distinct_values"),
            F.sum(F.when(text.isNotNull() & ~is_valid, occurrences).otherwise(0)).alias(
                "invalid"
            ),
        )
    )


def find_unreconciled_ids(delivery: Delivery) -> DataFrame:
    """Return the transaction ids that don't have exactly one header and one detail."""
    headers, details = (
        records.select(
            null_if_missing(F.col("transaction_id")).alias("transaction_id"),
            F.lit(is_header).alias("header"),
        )
        for records, is_header in ((delivery.headers, True), (delivery.details, False))
    )
    counts = (
        headers.unionByName(details)
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count_if("header").alias("header_count"),
            F.count_if(~F.col("header")).alias("detail_count"),
        )
    )
    header_count = F.col("header_count")
    detail_count = F.col("detail_count")
    finding = (
        F.when(detail_count == 0, "no_detail")
        .when(header_count == 0, "no_header")
        .otherwise("repeated")
    )
    return counts.filter((header_count != 1) | (detail_count != 1)).withColumn(
        "finding", finding
    )


def find_conflicting_headers(headers: DataFrame) -> DataFrame:
    """Return ids with conflicting headers, flagging those where deduplication keeps an invalid one over a valid one."""
    fields = HEADERS.fields[1:]
    normalized = headers.withColumns(
        {field: null_if_missing(F.col(field)) for field in HEADERS.fields}
    )
    versions = (
        normalized.filter(F.col("transaction_id").isNotNull())
        .groupBy(*HEADERS.fields)
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
        .transform(cleaning.parse_fields, fields)
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("line_no").alias("kept_line_no"),
        F.min(F.when(cleaning.all_valid(fields), F.col("line_no"))).alias(
            "first_valid_line_no"
        ),
    )
    valid_copy_lost = F.coalesce(
        F.col("first_valid_line_no") > F.col("kept_line_no"), F.lit(False)
    )
    return per_id.filter(F.col("versions") > 1).withColumn(
        "valid_copy_lost", valid_copy_lost
    )


def customer_master(customers: DataFrame) -> DataFrame:
    """Return one row per normalised customer id, with its first contact details and a flag for conflicting records."""
    contact = F.struct(*CONTACT_COLUMNS)
    per_id = (
        cleaning.parse_records(customers, CUSTOMERS)
        .groupBy("customer_id")
        .agg(
            F.min_by(contact, "line_no").alias("contact"),
            F.count("*").alias("records"),
            (F.min(contact) != F.max(contact)).alias("conflicting"),
        )
    )
    return per_id.select("customer_id", "contact.*", "records", "conflicting")


def find_unknown_customers(delivery: Delivery) -> DataFrame:
    """Return the customers that have clean transactions but no record in the customer file."""
    customer_activity = (
        cleaning.clean_trades(delivery)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("transaction_amount").alias("amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    known_ids = (
        cleaning.parse_records(delivery.customers, CUSTOMERS)
        .select("customer_id")
        .distinct()
    )
    return customer_activity.join(known_ids, "customer_id", "left_anti")
