"""Test physical plan properties that matter at scale but are not visible in query results."""

import re
from types import SimpleNamespace

import pytest

from tallyhouse.jobs import catalog
from tallyhouse.plans.cleaning import clean_trades
from tallyhouse.queries import history, inventory, reports
from tallyhouse.session import default_settings, get_checkpoint_dir, work_folder
from tallyhouse.sources.snapshots import import_history
from tallyhouse.sources.tables import read_raw_delivery, read_snapshot_rows


@pytest.fixture
def plan(like_a_cluster, capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_report_prunes_unused_columns(spark, sample_dir, plan):
    (schema,) = re.findall(
        r"ReadSchema: (.*)", plan(reports.monthly_status_counts(spark, sample_dir))
    )
    assert re.findall(r"(\w+):", schema) == [
        "transaction_id",
        "transaction_date",
        "transaction_status",
        "run_at",
    ]


def test_date_range_filter_is_pushed_down(spark, sample_dir, plan):
    plan_text = plan(reports.transactions_in_date_range(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(transaction_date,2024-02-29), LessThanOrEqual(transaction_date,2024-08-15)"
        in plan_text
    )


def test_headers_and_details_are_shuffled_once_each(spark, sample_dir, plan):
    assert count_shuffles(plan(clean_trades(read_raw_delivery(spark, sample_dir)))) == 2


def test_ledger_valuation_adds_no_shuffle(spark, awkward_dir, plan):
    ledger_df = inventory.inventory_cost_ledger(spark, awkward_dir)
    assert count_shuffles(plan(ledger_df)) == 0
    assert ledger_df.rdd.getNumPartitions() == 8


def test_ledger_view_scans_snapshots_once(spark, awkward_dir, folder, plan):
    import_history(read_snapshot_rows(spark, awkward_dir), folder)
    catalog.publish_views(spark, folder, "scanned")
    ledger_df = spark.table(f"scanned.{catalog.LEDGER_VIEW}")
    assert ledger_df.collect()
    final_plan, _, _ = plan(ledger_df).partition("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 1


def test_snapshot_diff_uses_no_join(spark, sample_dir, plan):
    assert "Join" not in plan(history.snapshot_diff(spark, sample_dir))


def test_cost_function_uses_no_python_udf(spark, sample_dir, plan):
    assert "Python" not in plan(inventory.average_cost_function(spark, sample_dir))


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving checkpoint and work directories."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(session, "links").startswith("hdfs:///shared/links-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None
