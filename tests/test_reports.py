"""Tests for business report logic, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from tallyhouse.plans import reports
from tallyhouse.plans.curated import curate, curate_between, curate_last_months
from tallyhouse.queries import inventory
from tests.support import make_snapshot_row, create_snapshot_df


def test_curate_keeps_earliest_date_and_breaks_ties_by_oldest_run(spark):
    duplicates = [
        make_snapshot_row("T1", 5),
        make_snapshot_row("T1", 4, run=2, price=2.0),
        make_snapshot_row("T1", 4, run=3, price=3.0),
        make_snapshot_row("T1", 6, run=4),
    ]
    assert [
        row.price for row in curate(create_snapshot_df(spark, duplicates)).collect()
    ] == [2.0]


def test_date_range_excludes_transaction_with_duplicate_before_start(spark):
    snapshot_df = create_snapshot_df(
        spark,
        [
            make_snapshot_row("T1", 5),
            make_snapshot_row("T1", 1, run=2),
            make_snapshot_row("T2", 9),
            make_snapshot_row("T2", 5, run=2),
        ],
    )
    curated_df = curate_between(snapshot_df, date(2024, 1, 2), date(2024, 1, 8))
    assert [row.transaction_id for row in curated_df.collect()] == ["T2"]


@pytest.mark.parametrize("day", [date(202, 1, 1), date(1582, 10, 10)])
def test_date_range_can_start_in_mistyped_year(spark, day):
    assert (
        curate_between(
            create_snapshot_df(spark, [make_snapshot_row("T1", day)]), day, day
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "displaced_date", [date(2023, 5, 31), date(2023, 7, 1), date(2030, 1, 1)]
)
def test_three_month_window_ends_at_latest_curated_date_of_any_status(
    spark, displaced_date
):
    rows = [
        make_snapshot_row("T1", date(2023, 2, 27), customer_id="too early"),
        make_snapshot_row("T2", date(2023, 2, 28), customer_id="just inside"),
        make_snapshot_row("T3", date(2023, 5, 31), transaction_status="pending"),
        make_snapshot_row("T3", displaced_date, run=2),
    ]
    recent_df = curate_last_months(create_snapshot_df(spark, rows), 3, ["*"])
    assert [
        volume.customer_id for volume in reports.customer_volumes(recent_df).collect()
    ] == ["just inside"]


@pytest.mark.parametrize(
    ("months", "mean"), [([1, 1, 1, 3], 2.0), ([1, *range(1, 9)], 1.13), ([], None)]
)
def test_monthly_mean_excludes_months_without_rejections(spark, months, mean):
    rejected_rows = [
        make_snapshot_row(f"R{n}", date(2024, month, 1), transaction_status="rejected")
        for n, month in enumerate(months)
    ]
    assert reports.mean_monthly_rejections(
        create_snapshot_df(spark, [make_snapshot_row("T1"), *rejected_rows])
    ).collect() == [(mean,)]


def test_ranking_breaks_rounded_volume_ties_by_id_then_name(spark):
    rows = [
        make_snapshot_row("T1", customer_id="C9", transaction_amount=0.1),
        make_snapshot_row("T2", customer_id="C9", transaction_amount=0.2),
        make_snapshot_row("T3", customer_id="C10", transaction_amount=0.3),
        make_snapshot_row(
            "T4", customer_id="C10", transaction_amount=0.3, customer_name=None
        ),
    ]
    ranked_df = reports.customer_ranking(
        reports.customer_volumes(create_snapshot_df(spark, rows))
    )
    assert [row[:3] for row in sorted(ranked_df.collect())] == [
        (1, "C10", None),
        (2, "C10", "Test Customer"),
        (3, "C9", "Test Customer"),
    ]


def test_inventory_rollforward_balances_every_month(spark, sample_dir):
    for month in inventory.monthly_inventory_rollforward(spark, sample_dir).collect():
        assert month.opening_value + month.purchases == pytest.approx(
            month.closing_value + month.cost_of_sales
        )
