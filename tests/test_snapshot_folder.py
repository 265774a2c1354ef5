"""Tests for flat-file snapshots, compaction and PII erasure in the processed folder. All contacts are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import catalog, compaction
from tallyhouse.jobs.retention import erase_inactive_contacts
from tallyhouse.plans.curated import deduplicate_transactions
from tallyhouse.sources import folders, snapshots
from tests.support import (
    assert_same_records,
    collect_records,
    make_snapshot_row,
    create_snapshot_df,
    write_snapshot_file,
)

OLD_DATE = date(2023, 3, 3)


def test_flat_files_are_read_in_place_alongside_new_snapshots(spark, folder):
    write_snapshot_file(
        folder,
        "transactions_20240310_023001.parquet",
        [make_snapshot_row("T1", price=2.0)],
    )
    Path(folder, "notes.txt").write_text("not a snapshot")
    catalog.publish_views(spark, folder, "adopted")
    write_snapshot_file(
        folder,
        "transactions_20240310_023000.parquet",
        [make_snapshot_row("T1", price=1.0)],
    )
    snapshots.write_snapshot(
        create_snapshot_df(
            spark, [make_snapshot_row("T1"), make_snapshot_row("T2")]
        ).drop("run_at"),
        folder,
    )

    published_df = spark.table("adopted.v_transactions").select(
        "transaction_id", "price"
    )
    assert sorted(published_df.collect()) == [("T1", 1.0), ("T2", 5.0)]
    first_row = min(
        deduplicate_transactions(
            snapshots.read_snapshots(spark, folder, snapshots.source_file())
        ).collect()
    )
    assert (first_row.source_file, str(first_row.run_at)) == (
        "transactions_20240310_023000.parquet",
        "2024-03-10 02:30:00",
    )
    snapshots.withdraw_snapshot(spark, folder, "transactions_20240310_023000")
    assert min(spark.table("adopted.v_transactions").collect()).price == 2.0


@pytest.mark.parametrize(
    "name", ["export", "transactions_20240230_000000", "transactions_2024011_00000"]
)
def test_read_raises_on_missing_folder_or_invalid_filename_timestamp(
    spark, folder, name
):
    with pytest.raises(FileNotFoundError, match="folder is missing"):
        snapshots.read_snapshots(spark, folder)
    write_snapshot_file(folder, f"{name}.parquet", [])
    with pytest.raises(snapshots.SnapshotError, match=name):
        snapshots.read_snapshots(spark, folder)


def test_readers_switch_to_compacted_table_and_can_still_roll_back(spark, folder):
    def get_transaction_days():
        curated_df = spark.table("compacting.v_transactions")
        return dict(
            curated_df.select("transaction_id", F.day("transaction_date")).collect()
        )

    history = [
        make_snapshot_row("T1", 5),
        make_snapshot_row("T1", 4, run=2),
        make_snapshot_row("T2", 6, run=2),
        make_snapshot_row("T1", 4, run=3),
    ]
    snapshots.import_history(create_snapshot_df(spark, history), folder)
    catalog.publish_views(spark, folder, "compacting")
    assert compaction.compact_snapshots(spark, folder).count() == 3
    assert all(
        "/compacted=0/" in file
        for file in snapshots.read_snapshots(spark, folder).inputFiles()
    )
    snapshots.write_snapshot(
        create_snapshot_df(spark, [make_snapshot_row("T1", 3)]).drop("run_at"), folder
    )
    assert get_transaction_days() == {"T1": 3, "T2": 6}

    with pytest.raises(snapshots.SnapshotError, match="withdraw those first"):
        snapshots.withdraw_snapshot(spark, folder, "transactions_20240302_023000")
    for expected in ({"T1": 4, "T2": 6}, {"T1": 4, "T2": 6}, {"T1": 5}):
        snapshot_name = snapshots.withdraw_snapshot(spark, folder)
        assert get_transaction_days() == expected
    snapshots.restore_snapshot(spark, folder, snapshot_name)
    assert get_transaction_days() == {"T1": 4, "T2": 6}


def test_compaction_is_idempotent_and_does_not_publish_invalid_output(
    spark, folder, monkeypatch
):
    history = [
        make_snapshot_row("T1", 5),
        make_snapshot_row("T1", 5, run=2),
        make_snapshot_row("T1", 4, run=3),
        make_snapshot_row("T1", 6, run=4),
    ]
    snapshots.import_history(create_snapshot_df(spark, history), folder)
    compacted_records = collect_records(compaction.compact_snapshots(spark, folder))
    assert sorted(record["run_at"].day for record in compacted_records) == [1, 3]
    assert_same_records(
        collect_records(compaction.compact_snapshots(spark, folder)), compacted_records
    )

    monkeypatch.setattr(
        compaction, "rows_that_ever_counted", lambda df: df.filter(F.day("run_at") == 1)
    )
    with pytest.raises(compaction.CompactionError, match="T1"):
        compaction.compact_snapshots(spark, folder)
    assert snapshots.read_snapshots(spark, folder).count() == 2


def test_erasure_recovers_from_failures_and_removes_contact_from_all_files(
    spark, folder, tmp_path, monkeypatch
):
    def make_inactive_row(transaction_id, run):
        return make_snapshot_row(
            transaction_id,
            OLD_DATE,
            run,
            customer_id="C9",
            customer_name="Idle",
            customer_email="i@x.test",
        )

    history = [
        make_inactive_row("T1", 1),
        make_snapshot_row("T2", OLD_DATE),
        make_inactive_row("T3", 2),
        make_snapshot_row("T4", date(2023, 3, 4), run=4),
        make_inactive_row("T5", 5),
    ]
    snapshots.import_history(create_snapshot_df(spark, history[:2]), folder)
    compaction.compact_snapshots(spark, folder)
    snapshots.import_history(
        create_snapshot_df(spark, history[2:]).withColumn("note", F.lit("extra")),
        f"{tmp_path}/more",
    )
    for snapshot_dir in Path(tmp_path, "more").glob("snapshot=*"):
        snapshot_dir.rename(Path(folder, snapshot_dir.name))
    write_snapshot_file(
        folder, "transactions_20240303_023000.parquet", [make_inactive_row("T6", 3)]
    )
    snapshots.withdraw_snapshot(spark, folder)
    snapshots.stage_snapshot(create_snapshot_df(spark, history), folder)
    unaffected_files = set(Path(folder).glob("snapshot=transactions_20240304_023000/*"))

    original_move = folders.move

    def move_then_fail(spark, source, target):
        original_move(spark, source, target)
        if "/discarded/" in target:
            raise RuntimeError("stopped by the test")

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped by the test"
        ):
            patch.setattr(folders, "move", move_then_fail)
            erase_inactive_contacts(spark, folder, f"{tmp_path}/discarded")
    erase_inactive_contacts(spark, folder, f"{tmp_path}/discarded")
    assert erase_inactive_contacts(spark, folder, f"{tmp_path}/discarded") == []

    erased_fields = {"customer_name": None, "customer_email": None}
    expected = [
        row | erased_fields if row["customer_id"] == "C9" else row
        for row in [*history[:4], make_inactive_row("T6", 3)]
    ]
    assert_same_records(
        collect_records(snapshots.read_snapshots(spark, folder)), expected
    )
    files = [file for file in Path(folder).rglob("*.parquet") if file.is_file()]
    assert all(
        "Idle" not in pq.ParquetFile(file).read()["customer_name"].to_pylist()
        for file in files
    )
    assert (
        spark.read.parquet(
            snapshots.snapshot_path(folder, "transactions_20240302_023000")
        )
        .first()
        .note
        == "extra"
    )
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    with pytest.raises(ValueError, match="outside"):
        erase_inactive_contacts(spark, folder, f"{folder}/_bin")
