"""Tests for the published SQL views."""

import pytest

from tallyhouse.jobs import catalog
from tallyhouse.queries import reports
from tallyhouse.queries.statements import render_sql
from tallyhouse.schema import DeliveryError
from tallyhouse.sources import snapshots
from tallyhouse.sources.raw_files import write_raw_folder
from tallyhouse.sources.tables import read_raw_delivery, read_snapshot_rows
from tests.support import (
    assert_same_records,
    query_duckdb_records,
    collect_records,
    make_snapshot_row,
    create_snapshot_df,
)

STATEMENTS = {
    "v_transactions": "curated_transactions",
    "v_aprovadas_por_mes": "approved_by_month",
    "v_top_cliente_3m": "customer_volume_3m",
    "v_media_rejeicoes_mes": "mean_monthly_rejections",
    "v_preco_medio_estoque": "inventory_cost_ledger",
}


def test_views_match_reference_sql_in_new_session(spark, data_dir, folder):
    snapshots.import_history(read_snapshot_rows(spark, data_dir), folder)
    catalog.publish_views(spark, folder, "published", ledger_block_rows=20)
    other_session = spark.newSession()
    for view, query_name in STATEMENTS.items():
        expected = query_duckdb_records(data_dir, render_sql(query_name))
        assert_same_records(
            collect_records(other_session.table(f"published.{view}")), expected
        )
    udf_result_df = other_session.sql(
        "SELECT published.fn_preco_medio(array('buy'), array(2D), array(3D))"
    )
    assert udf_result_df.first()[0] == [(2, 3)]


def test_views_reflect_new_snapshots_and_can_be_republished(spark, tmp_path):
    def get_row_counts():
        return {
            view.relation_name: view.row_count
            for view in catalog.describe_views(spark, "live").collect()
        }

    for name in ("one folder", "another"):
        (tmp_path / name).mkdir()
    catalog.publish_views(spark, f"{tmp_path}/one folder", "live")
    assert snapshots.list_snapshots(spark, f"{tmp_path}/one folder") == []
    assert list(get_row_counts().values()) == [0, 0, 0, 0, 1, 0]
    for _ in range(2):
        snapshots.write_snapshot(
            create_snapshot_df(
                spark, [make_snapshot_row("T1"), make_snapshot_row("T2")]
            ).drop("run_at"),
            f"{tmp_path}/one folder",
        )
    assert list(get_row_counts().values()) == [4, 2, 1, 1, 1, 1]
    catalog.publish_views(spark, f"{tmp_path}/another", "live")
    assert get_row_counts()["transactions_raw"] == 0


def test_estimates_shortest_id_prefix_for_block_size(spark):
    transactions_df = spark.range(10_000, 15_000).selectExpr(
        "'TXN-' || id AS transaction_id", "curdate() AS transaction_date"
    )
    assert [
        catalog.estimate_prefix_length(transactions_df, block_rows)
        for block_rows in (10_000, 2_000, 150)
    ] == [0, 6, 7]


def test_withdrawing_the_only_snapshot_leaves_empty_views(spark, folder):
    with pytest.raises(FileNotFoundError):
        catalog.publish_views(spark, folder, "emptied")
    snapshots.import_history(
        create_snapshot_df(spark, [make_snapshot_row("T1"), make_snapshot_row("T2")]),
        folder,
    )
    catalog.publish_views(spark, folder, "emptied")
    snapshots.withdraw_snapshot(spark, folder)
    for view in (catalog.RAW_VIEW, catalog.CURATED_VIEW, catalog.LEDGER_VIEW):
        assert spark.table(f"emptied.{view}").collect() == []


def test_rerunning_load_and_publish_gives_same_metrics(spark, awkward_dir, tmp_path):
    write_raw_folder(read_raw_delivery(spark, awkward_dir), f"{tmp_path}/raw")
    metrics_per_run = []
    for _ in range(2):
        catalog.load_and_publish(
            spark, f"{tmp_path}/raw", f"{tmp_path}/processed", "twice"
        )
        metrics_per_run.append(
            collect_records(catalog.query_business_metrics(spark, "twice"))
        )
    assert_same_records(*metrics_per_run)


def test_nothing_is_published_after_a_failed_load(spark, tmp_path):
    with pytest.raises(DeliveryError):
        catalog.load_and_publish(
            spark, f"{tmp_path}/raw", f"{tmp_path}/processed", "never"
        )
    assert not spark.catalog.databaseExists("never")


def test_report_registers_temp_view(spark, sample_dir):
    monthly_df = reports.approved_by_month(spark, sample_dir)
    assert (
        spark.sql("SELECT count(*) FROM v_aprovadas_por_mes").first()[0]
        == monthly_df.count()
    )
