"""Parse and normalise raw string fields. Invalid values become null instead of raising an error."""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel strings that source systems use for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

DATE_FORMATS = ("yyyy-M-d",)

# These patterns are stricter than Spark's parsers, which accept "2023" as a date and "1d" or "0x1p3" as numbers.
_DATE_PARTS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "T": "T",
    "Z": "Z",
}
_NUMBER = r"(?i)\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity) *+\z"


def is_missing_marker(text: Column) -> Column:
    """Check whether a field is empty or exactly matches a missing-value marker."""
    # Catalyst folds this to a constant array; `isin` would cost several calls into the JVM for each marker.
    return F.array_contains(F.split(F.lit(",".join(MISSING_MARKERS)), ","), text)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return F.when(~is_missing_marker(text), text)


def strip_white_space(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_customer_id(text: Column) -> Column:
    """Trim whitespace and remove zero padding from `C<digits>` IDs: C007 becomes C7, and C000 becomes C0."""
    unpadded = F.regexp_replace(strip_white_space(text), r"\AC0+(?=[0-9]++\z)", "C")
    # Fast path: most IDs are already normalised, and checking is much cheaper than rewriting them.
    return F.when(text.rlike(r"\AC[1-9][0-9]*+\z"), text).otherwise(unpadded)


def normalize_email(text: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it has no @."""
    address = F.translate(strip_white_space(text), ascii_uppercase, ascii_lowercase)
    return F.when(text.contains("@"), address)


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date using the first format that fully matches. The default accepts 2025-07-04 and 2025-7-4.

    A format needs `yyyy`, `MM` or `M`, and `dd` or `d`; single-letter tokens accept one or two digits. Optional
    `HH`, `mm` and `ss` tokens are validated and then discarded. `T`, `Z` and non-letter characters match literally.
    """

    def parse_with_format(date_format: str) -> Column:
        pattern = date_pattern(date_format)
        ymd_text = (
            text
            if date_format in DATE_FORMATS
            else F.regexp_replace(text, pattern, "${year}-${month}-${day}")
        )
        return F.when(text.rlike(pattern), ymd_text.try_cast("date"))

    return F.coalesce(*map(parse_with_format, formats))


def date_pattern(date_format: str) -> str:
    """Convert a `parse_date` format to a regular expression. Raise ValueError if the format is invalid."""
    tokens = [
        match[0] for match in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]", date_format)
    ]
    fields = [token for token in tokens if token.isascii() and token.isalpha()]
    if set(fields) - set(_DATE_PARTS) or sorted(
        field[0] for field in fields if field[0] in "yMd"
    ) != sorted("yMd"):
        raise ValueError(f"Not a date format: {date_format}")
    return (
        r"\A"
        + "".join(
            _DATE_PARTS.get(token) or rf"\x{{{ord(token):x}}}" for token in tokens
        )
        + r"\z"
    )


def parse_number(text: Column) -> Column:
    """Parse an infinity or a decimal number with optional sign, exponent and surrounding spaces. Never returns NaN."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))
