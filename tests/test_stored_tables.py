"""Tests for merges, upserts, compaction and refreshes under reruns, failures and out-of-order input."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.jobs.curated_store import CuratedTable, LatestTable
from tallyhouse.jobs.dashboard import refresh_dashboard
from tallyhouse.plans import dashboard
from tallyhouse.sources import folders
from tallyhouse.sources.dated_table import DatedTable
from tallyhouse.sources.keyed_table import DISPLACED, KeyedTable
from tallyhouse.sources.versioned import read_published
from tests.support import (
    assert_same_records,
    inject_task_failure,
    collect_records,
    make_snapshot_row,
    create_snapshot_df,
)


def test_keyed_table_matches_reference_dict_across_compactions(spark, folder):
    table = KeyedTable(
        spark,
        folder,
        StructType.fromDDL("key int, value int"),
        ["key"],
        "value",
        compact_after=3,
    )
    rng, expected_state = Random(0), {}
    for version in range(9):
        keys = rng.sample(range(12), 5)
        changes = [
            (
                key,
                version,
                rng.random() < 0.3,
                (expected_state[key],) if key in expected_state else None,
            )
            for key in keys
        ]
        retractions = [
            (key, expected_state.pop(key), -1) for key in keys if key in expected_state
        ]
        upserts = {key: value for key, value, removed, _ in changes if not removed}
        expected_state |= upserts

        changes_df = spark.createDataFrame(
            changes, "key int, value int, removed boolean, former struct<value: int>"
        )
        assert table.commit(changes_df) == version
        assert sorted(table.read().collect()) == sorted(expected_state.items())
        assert sorted(table.change_feed(version).collect()) == sorted(
            retractions + [(*item, 1) for item in upserts.items()]
        )
    assert not any("changes/version=5" in file for file in table.read().inputFiles())


def test_upsert_does_not_require_prior_lookup(spark, folder):
    table = KeyedTable(
        spark, folder, StructType.fromDDL("key int, value int"), ["key"], "value"
    )
    for rows in ([(1, 10), (2, 20)], [(2, 21), (3, 30)], [], [(2, 22)]):
        table.commit(spark.createDataFrame(rows, "key int, value int"))
    assert sorted(table.read().collect()) == [(1, 10), (2, 22), (3, 30)]
    assert sorted(table.read(up_to=0).collect()) == [(1, 10), (2, 20)]


def test_move_raises_if_target_folder_exists(spark, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        folders.move(spark, f"{tmp_path}/first", f"{tmp_path}/second")


def test_merge_delivery_is_idempotent(spark, folder):
    table = CuratedTable(spark, folder)
    table.merge_runs(
        create_snapshot_df(
            spark,
            [
                make_snapshot_row("earlier", 5),
                make_snapshot_row("same day", 5),
                make_snapshot_row("absent", 5),
            ],
        )
    )
    clean_df = create_snapshot_df(
        spark,
        [
            make_snapshot_row("earlier", 4),
            make_snapshot_row("same day", 5, price=9.0),
            make_snapshot_row("new", 6),
        ],
    ).drop("run_at")

    def merge_and_get_actions():
        actions_df = table.read_with_actions(table.merge_delivery(clean_df))
        return dict(actions_df.select("transaction_id", "merge_action").collect())

    assert merge_and_get_actions() == {
        "earlier": "updated",
        "same day": "kept",
        "absent": "kept",
        "new": "inserted",
    }
    merged_records = collect_records(table.read())
    assert set(merge_and_get_actions().values()) == {"kept"}
    assert_same_records(collect_records(table.read()), merged_records)


@pytest.mark.parametrize(
    ("table_type", "method"), [(CuratedTable, "merge_runs"), (LatestTable, "upsert")]
)
def test_failed_write_leaves_table_unchanged(spark, folder, table_type, method):
    table = table_type(spark, folder)
    getattr(table, method)(create_snapshot_df(spark, [make_snapshot_row("T1", 5)]))
    records_before = collect_records(table.read())
    incoming_df = create_snapshot_df(
        spark, [make_snapshot_row(f"T{i}", 2, run=2) for i in range(20)]
    ).repartition(4)
    with pytest.raises(Exception, match="stopped by the test"):
        getattr(table, method)(inject_task_failure(incoming_df, "T7"))
    assert collect_records(table.read()) == records_before


def test_upserts_are_order_independent_and_idempotent(spark, folder):
    rows_by_run = {
        1: make_snapshot_row("T1", 5),
        2: make_snapshot_row("T1", 3, run=2),
        3: make_snapshot_row("T1", 9, run=3, customer_name=None),
    }
    table = LatestTable(spark, folder)
    for run in (2, 3, 1, 2):
        table.upsert(create_snapshot_df(spark, [rows_by_run[run]]))
    (latest_row,) = table.read().collect()
    assert (latest_row.transaction_date.day, latest_row.customer_name) == (9, None)
    assert (latest_row.first_run_at.day, latest_row.last_run_at.day) == (1, 3)


def test_repeated_upsert_produces_empty_change_feed(spark, folder):
    table = LatestTable(spark, folder)
    snapshot_df = create_snapshot_df(
        spark, [make_snapshot_row("T1"), make_snapshot_row("T2")]
    )
    table.upsert(snapshot_df)
    assert table.change_feed(table.upsert(snapshot_df)).isEmpty()


def test_small_batch_reads_and_compacts_only_affected_buckets(spark, folder):
    def open_table(**options):
        return KeyedTable(
            spark,
            folder,
            StructType.fromDDL("key long, value long"),
            ["key"],
            "value",
            2,
            **options,
        )

    def commit(keys_df, value):
        return open_table().commit(
            keys_df.select(
                F.col("id").alias("key"), F.lit(value).cast("long").alias("value")
            )
        )

    open_table(buckets=20).commit(
        spark.range(2000).selectExpr("id AS key", "0L AS value")
    )
    assert open_table().change_feed(
        commit(spark.range(1999, 2001), 1), [DISPLACED]
    ).select("key").collect() == [(1999,)]
    files_before = set(open_table().read().inputFiles())
    lookup_df = open_table().rows_for(spark.range(7, 8).toDF("key"))
    assert lookup_df.collect() == [(7, 0)]
    assert (len(lookup_df.inputFiles()), len(files_before)) == (1, 20)

    for value in (2, 3):
        commit(spark.range(7, 8), value)
    assert len(files_before & set(open_table().read().inputFiles())) == 19
    assert dict(open_table().read().collect()) == dict.fromkeys(range(1999), 0) | {
        7: 3,
        1999: 1,
        2000: 1,
    }


def test_dated_table_scans_at_most_max_parts_across_updates(spark, folder):
    table = DatedTable(
        spark, folder, StructType.fromDDL("day date, update int"), "day", max_parts=3
    )
    expected_state = {}
    for update, start_day in enumerate([1, 9, 12, 14, 15, 16, 13, 17, 20, 21, 22, 28]):
        start_date = date(2024, 1, start_day)
        expected_state = {
            day: value for day, value in expected_state.items() if day < start_date
        } | {start_date: update}
        table.replace_from(
            start_date,
            spark.sql(
                "SELECT :day AS day, :update AS update",
                {"day": start_date, "update": update},
            ),
        )
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert sorted(table.read().collect()) == sorted(expected_state.items())


def test_dashboard_refresh_is_atomic(spark, folder, monkeypatch):
    def get_published_counts():
        totals_df, top_transactions_df = (
            read_published(spark, folder, name)
            for name in ("totals", "top_transactions")
        )
        return totals_df.first().total_transactions, top_transactions_df.count()

    rows = [
        make_snapshot_row("T1"),
        make_snapshot_row("T2"),
        make_snapshot_row("T3", run=2),
    ]
    refresh_dashboard(create_snapshot_df(spark, rows[:2]), folder)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(
            dashboard,
            "top_transactions",
            lambda curated_df: inject_task_failure(curated_df, "T3"),
        )
        refresh_dashboard(create_snapshot_df(spark, rows), folder)
    assert get_published_counts() == (2, 2)
    refresh_dashboard(create_snapshot_df(spark, rows), folder)
    assert get_published_counts() == (3, 3)
