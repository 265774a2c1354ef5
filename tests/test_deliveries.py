"""Tests for delivery ingestion, compared with a character-by-character CSV parser and a plain Python loader."""

from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import deliveries
from tallyhouse.queries import loading, streams
from tallyhouse.schema import CLEAN_COLUMNS, SOURCES
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versioned import read_published
from tests import awkward, brute_force
from tests.support import assert_same_records, collect_records, read_parquet_records


def parse_delivery_files(data_dir):
    for delivery in read_parquet_records(data_dir, "deliveries"):
        for source in SOURCES:
            yield delivery["delivery_id"], source, brute_force.parse_csv(
                delivery[f"{source.name}_csv"]
            )


def expected_records(data_dir):
    return [
        {"delivery_id": delivery_id, "source": source.name, "record_no": record_no}
        | {
            name: brute_force.fields_to_record(parsed_csv[0], fields).get(name)
            for name in CLEAN_COLUMNS
        }
        for delivery_id, source, parsed_csv in parse_delivery_files(data_dir)
        if parsed_csv
        for record_no, fields in enumerate(parsed_csv[1], 1)
    ]


def expected_loads(data_dir):
    return [
        (delivery, brute_force.load_delivery(delivery))
        for delivery in read_parquet_records(data_dir, "deliveries")
    ]


def test_parsed_records_match_reference(spark, data_dir):
    assert_same_records(
        collect_records(loading.read_delivery_files(spark, data_dir)),
        expected_records(data_dir),
    )


def test_parsed_records_match_reference_on_fuzzed_csv(spark, tmp_path):
    # Generate random strings from all the characters that affect CSV parsing.
    rng = Random(0)
    fuzz_inputs = [
        "".join(rng.choices('"""a,,\n\n\r \\', k=rng.randrange(16)))
        for _ in range(3000)
    ]
    texts = [
        *fuzz_inputs[:500],
        *(f"qtty,price,customer_id\n{text}" for text in fuzz_inputs),
        'price\n"' + '""a\n' * 200_000 + '"',
    ]
    rows = [
        {"delivery_id": n, "landed_at": datetime(2024, 1, 1), "details_csv": text}
        for n, text in enumerate(texts)
    ]
    data_dir = awkward.write_tables(tmp_path, {"deliveries": rows})
    assert_same_records(
        collect_records(loading.read_delivery_files(spark, data_dir)),
        expected_records(data_dir),
    )


def test_schema_check(spark, data_dir):
    expected = []
    for delivery_id, source, parsed_csv in parse_delivery_files(data_dir):
        issues = [(None, "unreadable")]
        if parsed_csv:
            issues = [
                (name, "extra" if name in parsed_csv[0] else "missing")
                for name in set(source.fields) ^ set(parsed_csv[0])
            ]
        expected += [
            {
                "delivery_id": delivery_id,
                "source": source.name,
                "column_name": name,
                "issue": issue,
            }
            for name, issue in issues
        ]
    assert_same_records(
        collect_records(loading.delivery_schema_check(spark, data_dir)), expected
    )


def test_run_reports(spark, data_dir):
    reports = {
        report.delivery_id: report
        for report in loading.delivery_run_reports(spark, data_dir).collect()
    }
    assert len(reports) == len(expected_loads(data_dir))
    for delivery, load_result in expected_loads(data_dir):
        report = reports[delivery["delivery_id"]]
        if load_result:
            raw_count = load_result[0]
            clean_count = len(load_result[1])
            assert report[1:] == (
                "success",
                raw_count,
                clean_count,
                raw_count - clean_count,
                None,
            )
        else:
            assert report[1:5] == ("error", None, None, None) and report.message


def test_backfill_keeps_earliest_record_per_transaction(spark, data_dir):
    candidates = [
        ((row["transaction_date"], delivery["landed_at"], delivery["delivery_id"]), row)
        for delivery, load_result in expected_loads(data_dir)
        if load_result
        for row in load_result[1]
    ]
    expected = {
        row["transaction_id"]: row
        | {"total_value": row["qtty"] * row["price"], "delivery_id": sort_key[2]}
        for sort_key, row in sorted(
            candidates, key=lambda candidate: candidate[0], reverse=True
        )
    }
    assert_same_records(
        collect_records(loading.backfill_curated(spark, data_dir)),
        list(expected.values()),
    )


def test_streaming_load_matches_reference(spark, data_dir):
    expected = [
        {"delivery_id": delivery["delivery_id"]} | row
        for delivery, load_result in expected_loads(data_dir)
        if load_result
        for row in load_result[1]
    ]
    assert_same_records(
        collect_records(streams.stream_load_deliveries(spark, data_dir)), expected
    )


def test_extra_columns_are_preserved_in_output(spark, awkward_dir, folder):
    deliveries.load_deliveries(read_table(spark, awkward_dir, "deliveries"), folder)
    notes_df = read_published(spark, folder).select(
        F.try_element_at("details_extra", F.lit("note"))
    )
    assert {note for (note,) in notes_df.collect()} == {"a\rb", None}


def test_interrupted_backfill_restarts_without_duplicates_and_reports_failures(
    spark, awkward_dir, folder, monkeypatch
):
    archive_df = read_table(spark, awkward_dir, "deliveries")
    initial_records = collect_records(
        deliveries.backfill(archive_df, folder)["curated"]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(
            deliveries,
            "failures",
            lambda df: df.filter(F.raise_error("stopped by the test").isNull()),
        )
        deliveries.backfill(archive_df, folder)
    assert_same_records(
        collect_records(read_published(spark, folder, "curated")), initial_records
    )

    deliveries.backfill(archive_df, folder)
    assert_same_records(
        collect_records(read_published(spark, folder, "curated")), initial_records
    )
    failed_ids = [
        failure.delivery_id
        for failure in read_published(spark, folder, "failed").collect()
    ]
    assert sorted(failed_ids) == [
        delivery["delivery_id"]
        for delivery, load_result in expected_loads(awkward_dir)
        if not load_result
    ]
