"""Column names, types and allowed values shared by all jobs."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APPROVED, REJECTED, PENDING = STATUSES = ("approved", "rejected", "pending")
BUY, SELL = TRANSACTION_TYPES = ("buy", "sell")


class DeliveryError(ValueError):
    """Raised when a delivery file is missing, is unreadable or lacks a required column."""


class Source(NamedTuple):
    """The expected and required fields of one of the three files in a delivery."""

    name: str
    fields: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0]

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(field for field in self.fields if field not in self.optional)

    def check_columns(self, columns: Collection[str]) -> None:
        """Raise DeliveryError if a required field is missing from `columns`. Names must match exactly."""
        missing = [field for field in self.required if field not in columns]
        if missing:
            raise DeliveryError(
                f"The {self.name} file lacks required columns: {', '.join(missing)}"
            )


HEADERS = Source(
    "headers",
    (
        "transaction_id",
        "customer_id",
        "transaction_date",
        "transaction_amount",
        "transaction_status",
    ),
)
DETAILS = Source("details", ("transaction_id", "transaction_type", "qtty", "price"))
CUSTOMERS = Source(
    "customers",
    ("customer_id", "customer_name", "customer_email"),
    optional=("customer_name", "customer_email"),
)
SOURCES = (HEADERS, DETAILS, CUSTOMERS)


class Delivery(NamedTuple):
    """Raw records from a delivery's three files, with string fields and a `line_no` that sorts in file order."""

    headers: DataFrame
    details: DataFrame
    customers: DataFrame


CLEAN_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("transaction_date", DateType()),
        StructField("transaction_amount", DoubleType()),
        StructField("transaction_status", StringType()),
        StructField("transaction_type", StringType()),
        StructField("qtty", DoubleType()),
        StructField("price", DoubleType()),
        StructField("customer_name", StringType()),
        StructField("customer_email", StringType()),
    ]
)
SNAPSHOT_SCHEMA = StructType([*CLEAN_SCHEMA, StructField("run_at", TimestampNTZType())])

CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.names)
CONTACT_COLUMNS = CUSTOMERS.optional
TRADE_FIELDS = tuple(
    name for name in CLEAN_COLUMNS if name not in ("transaction_id", *CONTACT_COLUMNS)
)

# The order in which transactions are booked. IDs sort lexicographically, so T10 comes before T9.
BOOKING_ORDER = ("transaction_date", "transaction_id")
