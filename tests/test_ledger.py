"""Test moving average cost in the operator, the SQL view, the SQL function and the ledger table."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.average_cost import register_cost_function
from tallyhouse.jobs import catalog
from tallyhouse.jobs.ledger_store import LedgerTable
from tallyhouse.operators.moving_cost import Holding
from tallyhouse.plans import ledger, movement_lists
from tallyhouse.plans.ledger import extract_movements
from tallyhouse.sources.snapshots import import_history
from tests import brute_force
from tests.support import (
    assert_same_records,
    collect_records,
    make_snapshot_row,
    create_snapshot_df,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RANDOM = Random(0)
HISTORIES = {
    "oversold": [
        ("buy", 10.0, 5.0),
        ("buy", 10.0, 7.0),
        ("sell", 5.0, 1.0),
        ("sell", 20.0, 1.0),
        ("buy", 2.0, 9.0),
    ],
    "exactly emptied": [("buy", 0.1, 10.0), ("buy", 0.2, 10.0), ("sell", 0.3, 10.0)]
    * 40,
    "random": [
        (
            RANDOM.choice(["buy", "sell"]),
            round(RANDOM.uniform(0.01, 9), 2),
            RANDOM.uniform(1, 500),
        )
        for _ in range(400)
    ],
    # Each buy/sell pair retains 1e-9 of the prior inventory, so a cumulative product of weights underflows repeatedly.
    "fast turnover": [("buy", 1e-6, 3.0)]
    + [
        movement
        for _ in range(200)
        for movement in (("buy", 1e3, RANDOM.uniform(1, 500)), ("sell", 1e3, 1.0))
    ],
    "beyond 64 bits": [
        ("buy", 4e9, 2.0),
        ("buy", 0.01, 7.0),
        ("buy", 1e15, 3.0),
        ("sell", 1e15, 1.0),
    ]
    * 20
    + [("buy", 0.01, 1.0)] * 30
    + [("sell", 80000000000.5, 1.0), ("buy", 1.0, 4.0)],
    "huge": [
        ("buy", 1e16, 2.0),
        ("buy", 9e28, 3.0),
        ("sell", 9e28, 1.0),
        ("buy", 1e-9, 5.0),
        ("sell", 1e16, 1.0),
    ],
}


def create_single_day_df(spark, movements):
    """Build a DataFrame of same-day movements, preceded by an opening transaction that the ledger excludes."""
    rows = [
        make_snapshot_row(
            f"T{i:04}", 2, transaction_type=transaction_type, qtty=quantity, price=price
        )
        for i, (transaction_type, quantity, price) in enumerate(movements)
    ]
    return create_snapshot_df(spark, [make_snapshot_row("opening", 1), *rows])


@pytest.mark.parametrize("history", HISTORIES)
def test_parallel_scan_matches_brute_force(spark, history):
    entries = (
        ledger.compute_running_balances(
            extract_movements(create_single_day_df(spark, HISTORIES[history]))
        )
        .orderBy("transaction_id")
        .collect()
    )
    units, costs = zip(*brute_force.compute_positions(HISTORIES[history]))
    assert [Fraction(entry.units_held) for entry in entries] == list(units)
    assert [entry.average_cost for entry in entries] == pytest.approx(costs, rel=1e-12)


@pytest.mark.parametrize("block_rows", [5, 10**9])
@pytest.mark.parametrize("history", HISTORIES)
def test_sql_view_matches_brute_force(spark, folder, history, block_rows):
    import_history(create_single_day_df(spark, HISTORIES[history]), folder)
    catalog.publish_views(spark, folder, "ledger_test", ledger_block_rows=block_rows)
    entries = sorted(spark.table("ledger_test.v_preco_medio_estoque").collect())
    units, costs = zip(*brute_force.compute_positions(HISTORIES[history]))
    positions = [float(round(units_held, 2)) for units_held in units]
    assert [entry.estoque_acumulado for entry in entries] == pytest.approx(
        positions, rel=1e-14
    )
    assert [entry.preco_medio for entry in entries] == [
        round(cost, 2) for cost in costs
    ]


def test_scan_resumes_from_initial_holding(spark):
    movements_df = extract_movements(create_single_day_df(spark, HISTORIES["random"]))
    balances_df = ledger.compute_running_balances(
        movements_df, Holding(Decimal("12345678901.000000001"), 3.25)
    ).orderBy("transaction_id")
    *_, (units, cost) = brute_force.compute_positions(
        HISTORIES["random"], Fraction("12345678901.000000001"), Fraction(3.25)
    )
    assert balances_df.tail(1)[0][-2:] == (units, pytest.approx(cost, rel=1e-12))


def test_ledger_survives_loss_of_shuffle_files_and_cached_blocks(spark):
    balances_df = ledger.compute_running_balances(
        extract_movements(create_single_day_df(spark, HISTORIES["random"]))
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    units, _ = zip(*brute_force.compute_positions(HISTORIES["random"]))
    assert [
        Fraction(entry.units_held) for entry in sorted(balances_df.collect())
    ] == list(units)


def test_opening_transaction_is_first_approved_trade_with_lexicographic_tiebreak(spark):
    rows = [
        make_snapshot_row("T1", 1, transaction_status="rejected"),
        make_snapshot_row("T9", 2),
        make_snapshot_row("T10", 2),
        make_snapshot_row("T2", 1, customer_id="C2"),
    ]
    assert [
        entry.transaction_id
        for entry in extract_movements(create_snapshot_df(spark, rows)).collect()
    ] == ["T9"]


@pytest.mark.parametrize(
    "movement", [("buy", math.inf, 1.0), ("sell", 1.0, math.inf), ("buy", 1e40, 1.0)]
)
def test_out_of_range_value_fails_job(spark, movement):
    with pytest.raises(Exception, match="out of range in transaction T0000"):
        ledger.cost_ledger(
            extract_movements(create_single_day_df(spark, [movement]))
        ).collect()


def test_infinity_in_excluded_transactions_is_ignored(spark):
    rows = [
        make_snapshot_row("T1", 1, qtty=math.inf),
        make_snapshot_row("T2", 2, price=math.inf, transaction_status="rejected"),
        make_snapshot_row("T3", 3),
    ]
    assert [
        entry[-2:]
        for entry in ledger.cost_ledger(
            extract_movements(create_snapshot_df(spark, rows))
        ).collect()
    ] == [(1, 5)]


def test_sql_function_uses_floating_point_arithmetic(spark):
    register_cost_function(spark)
    states, empty_result, mismatched_result = spark.sql("""SELECT
            fn_preco_medio(array('buy', 'buy', 'sell'), array(0.1D, 0.2D, 0.3D), array(10D, 10D, 1D)),
            fn_preco_medio(array(), array(), array()),
            fn_preco_medio(array('buy'), array(), array(1D))""").first()
    assert (states, empty_result, mismatched_result) == (
        [(0.1, 10.0), (0.3, 10.0), (0.0, 10.0)],
        [],
        None,
    )


def test_movement_list_parts_concatenate_to_full_list(spark):
    movements_df = extract_movements(create_single_day_df(spark, HISTORIES["random"]))
    (expected,) = movement_lists.pack_by_customer_and_month(movements_df).collect()
    parts = sorted(movement_lists.pack_in_parts(movements_df, max_length=150).collect())
    assert [(part.part_no, len(part.ids)) for part in parts] == [
        (1, 150),
        (2, 150),
        (3, 100),
    ]
    for column in movement_lists.ARRAY_NAMES.values():
        assert [value for part in parts for value in part[column]] == expected[column]


def test_ledger_table_is_restated_from_first_affected_date(spark, folder):
    initial_rows = [
        make_snapshot_row("T1", 1),
        make_snapshot_row("T2", 2, qtty=0.1),
        make_snapshot_row("T3", 3, price=8.0),
        make_snapshot_row("U1", 6, customer_id="C2"),
        make_snapshot_row("T4", 9),
    ]
    # The late-arriving row becomes C2's opening transaction, which turns the previous one into a movement.
    updated_df = create_snapshot_df(
        spark, [*initial_rows, make_snapshot_row("U0", 2, run=2, customer_id="C2")]
    )
    table = LedgerTable(spark, folder)
    table.update(create_snapshot_df(spark, initial_rows))
    initial_files = set(table.read().inputFiles())

    assert table.update(updated_df, since=date(2024, 1, 2)) == date(2024, 1, 6)
    assert initial_files < set(table.read().inputFiles())
    assert table.update(updated_df, since=date(2024, 1, 2)) is None
    assert_same_records(
        collect_records(table.read()),
        collect_records(ledger.compute_running_balances(extract_movements(updated_df))),
    )

    assert table.update(updated_df.filter(F.day("transaction_date") < 3)) == date(
        2024, 1, 3
    )
    assert [entry.transaction_id for entry in table.read().collect()] == ["T2"]
