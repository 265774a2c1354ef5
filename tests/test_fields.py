"""Test column expressions on synthetic inputs, many of them deliberately malformed."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, fields, names, numbers


def assert_column_results(spark, column_fn, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    results = [
        result for (result,) in input_df.select(column_fn(F.col("value"))).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_missing_markers_become_null_only_on_exact_match(spark):
    unchanged = {text: text for text in (" NA", "na", "none", " ")}
    assert_column_results(
        spark, fields.null_if_missing, dict.fromkeys(fields.MISSING_MARKERS) | unchanged
    )


def test_normalize_customer_id(spark):
    cases = {
        "C007": "C7",
        "C000": "C0",
        "C0": "C0",
        "C10": "C10",
        "c01": "c01",
        "C01A": "C01A",
        "C": "C",
    }
    cases |= {"\tC02\xa0": "C2", "C03\n": "C3", "  ": "", "C 01": "C 01", None: None}
    assert_column_results(spark, fields.normalize_customer_id, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("C01 \t\xa0cA"), min_size=100, max_size=200))
def test_normalize_customer_id_is_idempotent(spark, ids):
    normalize = fields.normalize_customer_id
    assert_column_results(
        spark,
        lambda text: normalize(normalize(text)) == normalize(text),
        dict.fromkeys(ids, True),
    )


def test_normalize_email(spark):
    assert_column_results(
        spark,
        fields.normalize_email,
        {" A@B.test\xa0": "a@b.test", "É@b": "É@b", "a at b": None, None: None},
    )


def test_parse_date(spark):
    valid = {
        "2025-07-04": date(2025, 7, 4),
        "2025-7-4": date(2025, 7, 4),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2023-02-29",
        "2023",
        "2023-01",
        "04/07/2025",
        "2025-07-04 10:00:00",
        "2025-07-04\n",
        "0000-01-01",
        "25-7-4",
    ]
    assert_column_results(spark, fields.parse_date, valid | dict.fromkeys(invalid))


def test_parse_date_with_multiple_formats(spark):
    formats = "yyyy-M-d", "yyyy-M-d HH:mm:ss", "d/M/yyyy", "yyyyMMddTHH.mm"
    valid = [
        "2024-3-10",
        "2024-03-10 02:30:00",
        "2024-03-10 23:59:59",
        "10/3/2024",
        "20240310T02.30",
    ]
    invalid = [
        "2024-03-10 24:00:00",
        "2024-03-10 2:30:00",
        "31/04/2024",
        "10/3/24",
        "1/1/0000",
    ]
    invalid += ["20240310T02:30", "2024-03"]
    expected = dict.fromkeys(valid, date(2024, 3, 10)) | dict.fromkeys(invalid)
    assert_column_results(
        spark, lambda text: fields.parse_date(text, formats), expected
    )


def test_parse_number(spark):
    valid = {
        "5.": 5.0,
        ".5": 0.5,
        " +1e3 ": 1000.0,
        "-2": -2.0,
        "INF": math.inf,
        "-Infinity": -math.inf,
    }
    invalid = ["1,5", "1d", "2f", "0x1p3", "1_0", "$3", "NAN", ".", "e5", "1 2", "٣"]
    assert_column_results(spark, fields.parse_number, valid | dict.fromkeys(invalid))


def test_rounding_scales_first_and_breaks_ties_toward_positive_infinity(spark):
    cases = {
        1.005: 1.0,
        0.125: 0.13,
        0.135: 0.14,
        -0.125: -0.12,
        1e300: 1e300,
        math.inf: math.inf,
    }
    assert_column_results(spark, numbers.round_to_hundredths, cases, "double")


def test_calendar_keys(spark):
    sunday = date(2024, 3, 31)
    monday = date(2024, 12, 30)
    assert_column_results(
        spark, dates.month_key, {sunday: "2024-03", date(987, 1, 2): "0987-01"}, "date"
    )
    assert_column_results(
        spark, dates.month_label, {sunday: "março", monday: "dezembro"}, "date"
    )
    assert_column_results(
        spark, dates.week_start, {sunday: date(2024, 3, 25), monday: monday}, "date"
    )


def test_snapshot_name_round_trips_in_dst_gap(spark):
    gap_timestamp = datetime(2024, 3, 10, 2, 30, 5)
    name = "transactions_20240310_023005"
    assert_column_results(
        spark, dates.snapshot_name, {gap_timestamp: name}, "timestamp_ntz"
    )
    assert_column_results(spark, dates.run_of_snapshot, {name: gap_timestamp})


@pytest.mark.parametrize(
    ("start", "end", "inside"),
    [(None, None, {1, 2, 3}), (2, None, {2, 3}), (None, 2, {1, 2}), (2, 2, {2})],
)
def test_date_range_bounds_are_inclusive(spark, start, end, inside):
    start, end = (day and date(2024, 1, day) for day in (start, end))
    cases = {date(2024, 1, day): day in inside for day in (1, 2, 3)}
    assert_column_results(
        spark, lambda day: dates.in_date_range(day, start, end), cases, "date"
    )


def test_name_words_normalizes_and_tokenizes(spark):
    spellings = [
        "José Müller",
        "MULLER, JOSE",
        "Jose\u0301  Mu\u0308ller ",
        'José "Zé" Müller',
    ]
    assert_column_results(
        spark,
        names.name_words,
        dict.fromkeys(spellings, ["jose", "muller"]) | {"ΖΟΡΒΈΛ": ["ζορβελ"], "--": []},
    )
