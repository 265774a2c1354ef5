"""Parse CSV text stored in a column, where each row may have its own header line.

`from_csv` needs one schema for all rows and one record per value, so this module uses regular expressions.
Quoting follows RFC 4180, and records end in LF or CRLF. All quantifiers are possessive, so matching runs in
linear time and cannot overflow the stack on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_LINE_END = r"(?:\r?\n|\z)"
_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+){_LINE_END}"


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, dropping the byte-order mark, line endings and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def parse_field_values(record: Column) -> Column:
    """Parse a record into values, with fast paths for unquoted records and fully quoted ones without escapes."""
    fully_quoted_values = F.split(
        F.substr(record, F.lit(2), F.length(record) - 2), '","'
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(record.rlike(r'\A"[^"]*+"(?:,"[^"]*+")*+\z'), fully_quoted_values)
        .otherwise(F.transform(split_fields(record), unquote))
    )


def parse_header(text: Column) -> Column:
    """Return the column names in the header line, or null if there is no header."""
    return F.transform(
        split_fields(F.nullif(F.regexp_extract(text, _RECORD, 1), F.lit(""))), unquote
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & ~line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def is_well_formed_csv(text: Column, max_fields: Column) -> Column:
    """Check that all quotes are closed and no record has more than `max_fields` fields."""
    pattern = F.concat(
        F.lit(rf"\A\x{{FEFF}}?+(?:{_FIELD}(?:,{_FIELD}){{0,"),
        (max_fields - 1).cast("string"),
        F.lit(rf"}}+{_LINE_END})*+\z"),
    )
    return F.regexp_like(text, pattern)
