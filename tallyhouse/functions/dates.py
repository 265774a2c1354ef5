"""Calendar keys and labels, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_NAME_FORMAT = "transactions_%Y%m%d_%H%M%S"

# Portuguese month names for the dashboard, from January to December.
MONTH_LABELS = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a formatted string."""
    return F.trunc(day, "month")


def month_key(day: Column | str) -> Column:
    """Format the month as yyyy-MM."""
    return F.substring_index(F.to_date(day).cast("string"), "-", 2)


def month_label(day: Column | str) -> Column:
    """Return the Portuguese name of the month."""
    return F.elt(F.month(day), *map(F.lit, MONTH_LABELS))


def month_sequence(day: Column | str, num_months: int) -> Column:
    """Return the start dates of `num_months` consecutive months, beginning with the month of `day`."""
    first_month = month_start(day)
    return F.array(*(F.add_months(first_month, offset) for offset in range(num_months)))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def date_literal(day: date | None) -> Column:
    """Build a date literal. Plain `lit` uses Java's legacy calendar and fails on a mistyped year such as 0202."""
    return F.lit(day and day.isoformat()).cast("date")


def in_date_range(day: Column, start: date | None, end: date | None) -> Column:
    """Check whether `day` is in the inclusive range. A bound of None leaves that side unbounded."""
    after_start = F.lit(True) if start is None else day >= date_literal(start)
    return after_start if end is None else after_start & (day <= date_literal(end))


def snapshot_name(run_at: Column) -> Column:
    """Format a run timestamp as a snapshot name, such as transactions_20240101_120000.

    Avoids `date_format`, which converts through the session time zone and shifts times in a daylight saving gap.
    """
    date_part = F.year(run_at) * 10_000 + F.month(run_at) * 100 + F.day(run_at)
    time_part = F.hour(run_at) * 10_000 + F.minute(run_at) * 100 + F.second(run_at)
    return F.concat_ws(
        "_", F.lit("transactions"), F.lpad(date_part, 8, "0"), F.lpad(time_part, 6, "0")
    )


def run_of_snapshot(name: Column) -> Column:
    """Parse the run timestamp from a snapshot name."""
    return F.to_timestamp_ntz(name, F.lit("'transactions_'yyyyMMdd_HHmmss"))
