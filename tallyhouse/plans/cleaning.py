"""Transform the raw records of a delivery into clean, typed transactions.

The order of the steps matters. Records are deduplicated by id before validation, so a transaction whose first
record is invalid is dropped even if a valid duplicate follows. Deduplicating before the joins also prevents
duplicate keys from causing join fan-out.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    DATE_FORMATS,
    is_missing_marker,
    normalize_customer_id,
    parse_date,
    parse_number,
)
from tallyhouse.operators.lookup import find_hot_keys, salted_lookup_join
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.schema import (
    CLEAN_COLUMNS,
    CUSTOMERS,
    DETAILS,
    HEADERS,
    SOURCES,
    STATUSES,
    TRADE_FIELDS,
    TRANSACTION_TYPES,
    Delivery,
    Source,
)

MEASURES = ("transaction_amount", "qtty", "price")
ALLOWED_VALUES = {"transaction_status": STATUSES, "transaction_type": TRANSACTION_TYPES}


def parse_field(
    field: str, raw_value: Column, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse a raw field into its typed value, or null if it is missing or malformed."""
    if field in MEASURES:
        return parse_number(raw_value)
    if field == "transaction_date":
        return parse_date(raw_value, date_formats)
    return F.when(
        ~is_missing_marker(raw_value),
        normalize_customer_id(raw_value) if field == "customer_id" else raw_value,
    )


def parse_fields(
    records: DataFrame,
    fields: Iterable[str],
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    return records.withColumns(
        {
            name: parse_field(name, F.col(name).cast("string"), date_formats)
            for name in fields
        }
    )


def is_valid(field: str, value: Column) -> Column:
    """Check that a parsed value is non-null and passes its field's validation rule. Never returns null."""
    if field in ALLOWED_VALUES:
        return value.isNotNull() & value.isin(*ALLOWED_VALUES[field])
    if field in MEASURES:
        return value.isNotNull() & (value > 0)
    return value.isNotNull()


def all_valid(fields: Iterable[str] = TRADE_FIELDS) -> Column:
    return reduce(and_, (is_valid(field, F.col(field)) for field in fields))


def invalid_reason() -> Column:
    """Return the reason a parsed header and detail pair fails validation, or null if it is valid."""
    is_complete = reduce(and_, (F.col(field).isNotNull() for field in TRADE_FIELDS))
    return (
        F.when(~is_complete, "missing_value")
        .when(~all_valid(["transaction_status"]), "bad_status")
        .when(~all_valid(["transaction_type"]), "bad_type")
        .when(~all_valid(MEASURES), "not_positive")
    )


def parse_records(
    records: DataFrame, source: Source, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse a source file's fields and drop records with a null key. Other columns pass through."""
    source.check_columns(records.columns)
    missing_columns = {
        field: F.lit(None) for field in source.optional if field not in records.columns
    }
    return parse_fields(
        records.withColumns(missing_columns), source.fields, date_formats
    ).filter(F.col(source.key).isNotNull())


def parse_and_deduplicate(
    records: DataFrame,
    source: Source,
    scope: Sequence[str] = (),
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse the records and keep the first one per key, in file order."""
    return first_per_key(
        parse_records(records, source, date_formats), [*scope, source.key], ["line_no"]
    )


def clean_transactions(
    delivery: Delivery,
    scope: Sequence[str] = (),
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return one row per transaction with a valid first header and first detail, enriched with customer contact data.

    Extra input columns follow the ten clean columns. `scope` lists the columns that identify a delivery, so that
    deduplication and joins stay within each delivery. `date_formats` is passed to `fields.parse_date`.
    """
    delivery = _disambiguate_extra_columns(delivery, scope)
    headers, details, customers = (
        parse_and_deduplicate(records, source, scope, date_formats).drop("line_no")
        for records, source in zip(delivery, SOURCES)
    )
    trades = headers.join(details, [*scope, "transaction_id"]).filter(all_valid())
    join_keys = [*scope, "customer_id"]
    hot_keys = find_hot_keys(
        parse_fields(delivery.headers, ["customer_id"]),
        join_keys,
        row_id=[*scope, "line_no"],
    )
    enriched = salted_lookup_join(
        trades, customers, join_keys, spread_by="transaction_id", hot=hot_keys
    )
    extra_columns = enriched.drop(*scope, *CLEAN_COLUMNS).columns
    return enriched.select(
        *scope, *CLEAN_COLUMNS, *map(_quote_identifier, extra_columns)
    )


def clean_trades(delivery: Delivery) -> DataFrame:
    """Return the rows of `clean_transactions` without contact columns, skipping the customer join."""
    headers = parse_and_deduplicate(delivery.headers, HEADERS).select(*HEADERS.fields)
    details = parse_and_deduplicate(delivery.details, DETAILS).select(*DETAILS.fields)
    return headers.join(details, "transaction_id").filter(all_valid())


def get_customer_contacts(customers: DataFrame) -> DataFrame:
    """Return the name and email from the first record of each normalised customer id."""
    return parse_and_deduplicate(customers, CUSTOMERS).select(*CUSTOMERS.fields)


def _disambiguate_extra_columns(delivery: Delivery, scope: Sequence[str]) -> Delivery:
    """Append the source name to extra columns whose names collide, ignoring case as Spark does."""
    extra_columns = [
        [
            name
            for name in records.columns
            if name not in (*source.fields, *scope, "line_no")
        ]
        for records, source in zip(delivery, SOURCES)
    ]
    name_counts = Counter(
        name.lower() for names in (CLEAN_COLUMNS, *extra_columns) for name in names
    )
    return Delivery(
        *(
            records.withColumnsRenamed(
                {
                    name: f"{name}_{source.name}"
                    for name in names
                    if name_counts[name.lower()] > 1
                }
            )
            for records, source, names in zip(delivery, SOURCES, extra_columns)
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
