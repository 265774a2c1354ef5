"""Test the load job and snapshot storage with synthetic files, some of them deliberately malformed."""

import re
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text
from tallyhouse.jobs.load import run_load
from tallyhouse.plans.cleaning import clean_transactions
from tallyhouse.plans.curated import deduplicate_with_counts, curate
from tallyhouse.queries import loading, quality
from tallyhouse.queries.statements import render_sql
from tallyhouse.schema import CLEAN_COLUMNS, SOURCES, DeliveryError
from tallyhouse.sources import snapshots
from tallyhouse.sources.csv_files import NUM_CELL_COLUMNS, read_records
from tallyhouse.sources.raw_files import read_raw_folder
from tallyhouse.sources.versioned import read_published
from tests.awkward import write_tables
from tests.support import (
    assert_same_records,
    make_delivery,
    query_duckdb_records,
    inject_task_failure,
    make_snapshot_row,
    settings,
    create_snapshot_df,
    read_parquet_records,
)

HEADER_LINE = "transaction_id,customer_id,transaction_date,transaction_amount,transaction_status\n"
FILES = {
    "headers.csv": HEADER_LINE
    + "T1,C1,2024-01-02,10,approved\nT2,C2,2024-01-01,20,pending\nT3,NA,2024-01-01,5,pending\n",
    "details.csv": "transaction_id,transaction_type,qtty,price\nT1,buy,1,2\nT2,sell,3,4\nT3,buy,1,1\nT4,buy,1,1\n",
    "customers.csv": "customer_id,customer_name,customer_email\nC01,Ana,ana@example.test\n",
}


@pytest.fixture
def load(spark, tmp_path, folder):
    def write_and_load(**overrides):
        for name, text in (
            FILES | {f"{name}.csv": text for name, text in overrides.items()}
        ).items():
            if text is not None:
                (tmp_path / name).write_text(text, "utf-8", newline="")
        return run_load(spark, str(tmp_path), folder)

    return write_and_load


def written_rows(report):
    files = sorted(Path(report.output_path).glob("*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def test_load_reports_counts_and_writes_typed_snapshot(load):
    report = load()
    assert report[:4] == ("success", 3, 2, 1)
    assert re.search(r"transactions_\d{8}_\d{6}$", report.output_path)
    assert report.columns == list(CLEAN_COLUMNS)
    assert [list(row.values()) for row in written_rows(report)] == [
        ["T2", "C2", date(2024, 1, 1), 20.0, "pending", "sell", 3.0, 4.0, None, None],
        [
            "T1",
            "C1",
            date(2024, 1, 2),
            10.0,
            "approved",
            "buy",
            1.0,
            2.0,
            "Ana",
            "ana@example.test",
        ],
    ]


def test_csv_round_trip_preserves_values(spark, data_dir):
    report = loading.etl_run(spark, data_dir).first()
    rows = written_rows(report)
    assert_same_records(
        rows, query_duckdb_records(data_dir, render_sql("clean_transactions"))
    )
    assert rows == sorted(rows, key=lambda row: row["transaction_date"])
    assert report.clean_records == len(rows)
    assert (
        report.removed_records
        == quality.quarantine_removed_rows(spark, data_dir).count()
    )


def test_columns_resolve_by_name_and_extras_appear_only_in_snapshot_files(
    spark, load, folder
):
    report = load(
        details='\ufeffprice,note,qtty,transaction_type,transaction_id\r\n\r\n2,"a,""b""",1,buy,T1\n',
        customers="a.b,customer_id,NOTE\nx,C1\n",
    )
    (row,) = written_rows(report)
    assert list(row.items())[6:] == [
        ("qtty", 1.0),
        ("price", 2.0),
        ("customer_name", None),
        ("customer_email", None),
        ("note_details", 'a,"b"'),
        ("a.b", "x"),
        ("NOTE_customers", None),
    ]
    assert snapshots.read_snapshots(spark, folder).columns == [*CLEAN_COLUMNS, "run_at"]


def test_quoted_newlines_and_stray_quotes_are_preserved(load):
    report = load(
        customers='customer_id,customer_name\nC1,"one\n"",\ntwo,"\nC2,5" nail\n'
    )
    assert [row["customer_name"] for row in written_rows(report)] == [
        '5" nail',
        'one\n",\ntwo,',
    ]


@pytest.mark.parametrize("ends", [("\n", "\r\n"), ("\r\n", "\n")])
def test_mixed_line_endings_preserve_records_and_characters(load, ends):
    first_eol, second_eol = ends
    report = load(
        headers=f'{HEADER_LINE.strip()},note{first_eol}T1,C1,2024-01-01,1,approved,"a\r\nb"{second_eol}'
        f"T2,C1,2024-01-02,1,approved{second_eol}T3,C1,2024-01-03,1,approved,c\rd{first_eol}"
    )
    assert report[:4] == ("success", 3, 3, 0)
    assert [row["note"] for row in written_rows(report)] == ["a\r\nb", None, "c\rd"]


def test_colliding_column_names_get_source_suffix(load):
    report = load(
        details="Price,transaction_id,transaction_type,qtty,price,price,line_no,\n0,T1,buy,1,2,3,4,5\n",
        customers="Customer_Name,customer_id,customer_name,snapshot\nx,C1,Ana,y\n",
    )
    (row,) = written_rows(report)
    assert list(row.items())[7:] == [
        ("price", 2.0),
        ("customer_name", "Ana"),
        ("customer_email", None),
        ("Price_details", "0"),
        ("price_details_details", "3"),
        ("line_no_details", "4"),
        ("_details", "5"),
        ("Customer_Name_customers", "x"),
        ("snapshot_customers", "y"),
    ]


@pytest.mark.parametrize(
    "parts",
    [['"', '""', '","', '"long\n' + "x\n" * 900 + '"'], ['\n"a",",",""\n', '\n"b""",']],
)
def test_split_read_matches_whole_file_parse(spark, tmp_path, like_a_cluster, parts):
    rng = Random(0)
    weights = [20 / len(part) for part in parts] + [20] * 6
    fragments = rng.choices(
        [*parts, "é", "a", ",", "\n", "\r\n", "\r"], weights, k=9000
    )
    # The suffix closes any quoted field left open by the random fragments.
    text = "\ufeff" + "".join(fragments) + 'z"\n'
    (tmp_path / "soup.csv").write_text(text, "utf-8", newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_records(spark, f"{tmp_path}/soup.csv")
    unsplit_df = spark.createDataFrame([(text,)]).select(
        F.explode(csv_text.split_records(F.col("_1"))).alias("record")
    )
    expected = unsplit_df.select(
        F.transform(csv_text.split_fields(F.col("record")), csv_text.unquote)
    ).collect()
    assert records_df.orderBy("split", "row").select("cells").collect() == expected
    assert len(expected) > 300 and len(records_df.inputFiles()) > 8


def test_part_files_must_have_same_header(load, tmp_path):
    parts_dir = tmp_path / "customers.csv"
    parts_dir.mkdir()
    (parts_dir / "b").write_text("\ncustomer_id,customer_name\nC1,Bia\n")
    (parts_dir / "a").write_text('customer_id,customer_name\nC1,"A\nna"')
    assert written_rows(load(customers=None))[1]["customer_name"] == "A\nna"
    (parts_dir / "c").write_text("customer_name,customer_id\n")
    with pytest.raises(DeliveryError, match="different header lines"):
        load(customers=None)


def test_line_no_orders_records_across_part_files_and_splits(spark, tmp_path):
    for name in ("headers.csv", "details.csv"):
        (tmp_path / name).write_text(FILES[name])
    (tmp_path / "customers.csv").mkdir()
    ids = [f"C{i}" for i in range(900)]
    for name, part_ids in {
        "a": ids[:5],
        "b": [],
        "c": ids[5:800],
        "d": ids[800:],
    }.items():
        (tmp_path / "customers.csv" / name).write_text(
            "\n\n".join(["customer_id", *part_ids])
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        customers_df = read_raw_folder(spark, str(tmp_path)).customers
    assert dict(customers_df.dtypes)["line_no"] == "bigint"
    ids_by_line_no = dict(customers_df.select("line_no", "customer_id").collect())
    assert [ids_by_line_no[line_no] for line_no in sorted(ids_by_line_no)] == ids


def test_stored_records_are_much_smaller_than_source_csv(spark, tmp_path):
    rng = Random(0)
    text = "".join(
        f"T{i},C{rng.randrange(999)},2024-01-02,{rng.randrange(999)}\n"
        for i in range(9999)
    )
    (tmp_path / "headers.csv").write_text(text)
    stored_files = read_records(spark, f"{tmp_path}/headers.csv").inputFiles()
    assert (
        sum(Path(file.removeprefix("file:")).stat().st_size for file in stored_files)
        < len(text) / 5
    )


def test_wide_file_preserves_all_columns(load):
    extras = {f"extra{i}": f"value{i}" for i in range(2 * NUM_CELL_COLUMNS)}
    report = load(
        customers=f"{','.join(extras)},customer_id,customer_name\n{','.join(extras.values())},C1\n"
    )
    assert (
        written_rows(report)[1].items()
        >= (extras | {"customer_id": "C1", "customer_name": None}).items()
    )


def test_deduplication_keeps_first_record_across_file_splits(spark, load):
    duplicates = "".join(
        f"T1,C1,2024-01-02,{amount},approved\n" for amount in range(1, 500)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        report = load(
            headers=HEADER_LINE + "T9,C1,2024-01-02,1,approved\n" * 70 + duplicates
        )
    assert [row["transaction_amount"] for row in written_rows(report)] == [1.0]
    assert report.raw_records == 569


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"details": None}, "details file is missing"),
        ({"customers": ""}, "lacks required columns: customer_id"),
        (
            {"details": "transaction_id,transaction_type,QTTY,price \n"},
            "lacks required columns: qtty, price",
        ),
        (
            {"customers": "customer_id,customer_name\nC1,Ana\nC2,Bia,\n"},
            "more fields than its header",
        ),
        (
            {
                "customers": 'customer_id,customer_name\nC1,"a\nb"\nC2,"cut off\nC3,Cid\n'
            },
            "leaves a quote open",
        ),
    ],
)
def test_invalid_delivery_fails_without_writing(load, folder, changes, message):
    with pytest.raises(DeliveryError, match=message):
        load(**changes)
    assert not Path(folder).exists()


def test_load_succeeds_without_clean_rows(load):
    assert load(headers=HEADER_LINE)[:4] == ("success", 0, 0, 0)


def test_cleaning_fails_fast_on_missing_column(spark):
    delivery = make_delivery(spark)
    with pytest.raises(DeliveryError, match="price"):
        clean_transactions(delivery._replace(details=delivery.details.drop("price")))


def test_transaction_is_dropped_when_first_occurrence_is_invalid(spark):
    headers = [
        ("T1", "C1", "2024-01-02", amount, "approved") for amount in ("-1", "10")
    ]
    assert clean_transactions(
        make_delivery(spark, headers, [("T1", "buy", "1", "1")])
    ).isEmpty()


def test_runs_in_same_second_get_distinct_snapshots(spark, folder):
    clean_df = create_snapshot_df(spark, [make_snapshot_row("T1")]).drop("run_at")
    staged_paths = [snapshots.stage_snapshot(clean_df, folder) for _ in range(3)]
    assert (
        len({snapshots.commit_snapshot(spark, path, folder) for path in staged_paths})
        == 3
    )
    snapshots_df = snapshots.read_snapshots(spark, folder)
    assert (snapshots_df.count(), curate(snapshots_df).count()) == (3, 1)


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_snapshots_use_zstd_unless_session_sets_codec(spark, folder, chosen, codec):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    path = snapshots.write_snapshot(
        create_snapshot_df(session, [make_snapshot_row("T1")]).drop("run_at"), folder
    )
    (file,) = Path(path).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_failed_snapshot_write_commits_no_rows(spark, folder):
    clean_df = (
        create_snapshot_df(spark, [make_snapshot_row(f"T{i}") for i in range(50)])
        .drop("run_at")
        .repartition(4)
    )
    snapshots.write_snapshot(clean_df, folder)
    with pytest.raises(Exception, match="stopped by the test"):
        snapshots.write_snapshot(inject_task_failure(clean_df, "T9"), folder)
    assert spark.read.parquet(folder).count() == 50
    snapshots.write_snapshot(clean_df, folder)
    assert spark.read.parquet(folder).count() == 100


def test_rerun_after_stop_runs_three_loads_and_aborts_second_mid_write(
    spark, awkward_dir, monkeypatch
):
    outcomes = []

    def spy_run_load(spark, raw_dir, processed_dir, **options):
        outcomes.append(processed_dir)
        report = run_load(spark, raw_dir, processed_dir, **options)
        outcomes[-1] = report.status

    monkeypatch.setattr(loading, "run_load", spy_run_load)
    assert loading.rerun_after_stop(spark, awkward_dir).select(
        "copies"
    ).distinct().collect() == [(2,)]
    first_status, processed_dir, third_status = outcomes
    assert first_status == third_status == "success"
    assert (
        len(list(Path(processed_dir.removeprefix("file:"), "_staging").iterdir())) == 1
    )


def test_rerun_after_stop_counts_duplicates_without_shuffling_full_rows(
    spark, tmp_path, capsys
):
    headers = [
        (f"T{i}", "C1", f"2024-01-{i % 9 + 1}", "1", "approved") for i in range(200)
    ]
    details = [(f"T{i}", "buy", "1", "1") for i in range(200)]
    tables = {
        source.table: [
            {"line_no": i, **dict(zip(source.fields, values))}
            for i, values in enumerate(rows)
        ]
        for source, rows in zip(
            SOURCES, (headers, details, [("C1", "x" * 10_000, None)])
        )
    }
    result_df = loading.rerun_after_stop(spark, write_tables(tmp_path, tables))
    assert [(len(row.customer_name), row.copies) for row in result_df.collect()] == [
        (10_000, 2)
    ] * 200
    result_df.explain("formatted")
    size_units = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=\S+ (\w+)", capsys.readouterr().out
    )
    assert size_units and set(size_units) <= {"B", "KiB"}


def test_duplicates_are_counted_across_overlapping_snapshots(spark, like_a_cluster):
    expected = [
        (make_snapshot_row("sent twice", 1), 2),
        (make_snapshot_row("sent twice too", 1), 2),
        (make_snapshot_row("sent once", 2), 1),
        (make_snapshot_row("sent thrice", 2), 3),
        (make_snapshot_row("backdated", 3, run=2, price=9.0), 2),
        (make_snapshot_row("left on its day", 4), 1),
        (make_snapshot_row("twice in a run", 5), 2),
        (make_snapshot_row(None, 2), 2),
        (make_snapshot_row("undated", run=3, transaction_date=None), 2),
    ]
    resent = (
        ("sent twice", 1),
        ("sent twice too", 1),
        ("sent thrice", 2),
        (None, 3),
        ("undated", 6),
    )
    duplicates = [
        make_snapshot_row(transaction_id, day, run=2, price=7.0)
        for transaction_id, day in resent
    ]
    duplicates += [
        make_snapshot_row("sent thrice", 2, run=3),
        make_snapshot_row("backdated", 4),
        make_snapshot_row("twice in a run", 5),
    ]
    result_df = deduplicate_with_counts(
        create_snapshot_df(spark, duplicates + [row for row, _ in expected])
    )
    assert_same_records(
        [row.asDict() for row in result_df.collect()],
        [row | {"copies": n} for row, n in expected],
    )


def test_quarantine_preserves_raw_field_values(spark, awkward_dir, folder, monkeypatch):
    monkeypatch.setattr(quality, "work_folder", lambda spark, purpose: folder)
    removed_count = quality.quarantine_removed_rows(spark, awkward_dir).count()
    raw_headers = {
        header["line_no"]: header
        for header in read_parquet_records(awkward_dir, "raw_headers")
    }
    quarantined = read_published(spark, folder).collect()
    assert len(quarantined) == removed_count > 0
    assert all(
        raw_headers[header.line_no].items() <= header.asDict().items()
        for header in quarantined
    )


def test_withdrawn_snapshot_is_retained_and_can_be_restored(spark, folder):
    def read_curated_days():
        rows = curate(snapshots.read_snapshots(spark, folder)).collect()
        return {row.transaction_id: row.transaction_date.day for row in rows}

    snapshots.import_history(
        create_snapshot_df(
            spark,
            [
                make_snapshot_row("T1", 5),
                make_snapshot_row("T1", 3, run=2),
                make_snapshot_row("T2", 4, run=2),
            ],
        ),
        folder,
    )
    name = snapshots.withdraw_snapshot(spark, folder)
    assert name == "transactions_20240302_023000"
    assert snapshots.list_snapshots(
        spark, f"{folder}/{snapshots.WITHDRAWN_FOLDER}"
    ) == [name]
    assert read_curated_days() == {"T1": 5}
    snapshots.restore_snapshot(spark, folder, name)
    assert read_curated_days() == {"T1": 3, "T2": 4}
