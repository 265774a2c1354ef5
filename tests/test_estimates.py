"""Test sketches, the audit sample and the return rate solver against exact results."""

from collections import Counter, defaultdict

import pytest

from tallyhouse.plans import audit, estimates, portfolio
from tallyhouse.queries import customers, inputs, quality, reports
from tallyhouse.queries.statements import render_sql
from tests.support import (
    query_duckdb_records,
    make_snapshot_row,
    create_snapshot_df,
    read_parquet_records,
)


def strata(data_dir):
    groups = defaultdict(list)
    for row in query_duckdb_records(data_dir, render_sql("curated_transactions")):
        groups[
            row["transaction_date"].strftime("%Y-%m"), row["transaction_status"]
        ].append(row)
    return groups


def test_approx_active_customers_within_tolerance(spark, data_dir):
    active = defaultdict(set)
    for row in read_parquet_records(data_dir, "snapshot_rows"):
        if row["transaction_status"] == "approved":
            active[
                row["transaction_date"].year * 12 + row["transaction_date"].month
            ].add(row["customer_id"])
    estimated = reports.approx_active_customers(spark, data_dir).collect()
    estimates_by_month = {
        int(estimate.mes[:4]) * 12 + int(estimate.mes[5:]): estimate
        for estimate in estimated
    }
    assert estimates_by_month.keys() == active.keys()
    for month, estimate in estimates_by_month.items():
        exact = len(active[month]), len(
            active[month] | active[month - 1] | active[month - 2]
        )
        assert estimate[1:] == pytest.approx(exact, rel=0.03)


def test_approx_amount_quantiles_within_rank_error(spark, data_dir):
    groups = strata(data_dir)
    estimated = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert {estimate[:2]: estimate.total for estimate in estimated} == {
        key: len(rows) for key, rows in groups.items()
    }
    for estimate in estimated:
        amounts = [row["transaction_amount"] for row in groups[estimate[:2]]]
        for name, quantile in estimates.QUANTILES.items():
            assert estimate[name] in amounts
            assert sum(amount < estimate[name] for amount in amounts) <= (
                quantile + 0.005
            ) * len(amounts)
            assert sum(amount <= estimate[name] for amount in amounts) >= (
                quantile - 0.005
            ) * len(amounts)


def assert_heavy_hitters_within_bounds(reported, exact_counts):
    total = sum(exact_counts.values())
    assert {row.total_records for row in reported} == {total}
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in reported
    }
    for key, estimate, _ in reported:
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_approx_heavy_customers_within_bounds(spark, data_dir):
    ids = (
        header["customer_id"]
        for header in query_duckdb_records(data_dir, render_sql("parsed_headers"))
    )
    exact_counts = Counter(
        customer_id for customer_id in ids if customer_id is not None
    )
    assert_heavy_hitters_within_bounds(
        quality.approx_heavy_customers(spark, data_dir).collect(), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 1000 < 5 THEN 1 WHEN id % 1000 < 8 THEN 2 WHEN id % 1000 < 340 THEN 3 ELSE id END"
    headers_df = spark.range(0, 500_000, numPartitions=5).selectExpr(
        f"'C' || {id_expr} AS customer_id"
    )
    exact_counts = dict(headers_df.groupBy("customer_id").count().collect())
    assert_heavy_hitters_within_bounds(
        estimates.find_heavy_hitters(headers_df).collect(), exact_counts
    )


def test_resent_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    loaded_ids = {
        row["transaction_id"] for row in read_parquet_records(data_dir, "snapshot_rows")
    }
    header_counts = Counter(
        row["transaction_id"]
        for row in query_duckdb_records(data_dir, render_sql("header_texts"))
    )
    del header_counts[None]
    results = quality.approx_resent_screen(spark, data_dir).collect()
    flagged_ids = {row.transaction_id for row in results if row.maybe_loaded}
    assert sorted(row[:2] for row in results) == sorted(header_counts.items())
    assert header_counts.keys() & loaded_ids <= flagged_ids
    assert len(flagged_ids - loaded_ids) <= max(
        0.005 * len(header_counts.keys() - loaded_ids), 2
    )


@pytest.mark.parametrize("column", ["transaction_date", "transaction_amount"])
def test_audit_sample_is_unbiased_and_ignores_row_order(spark, sample_dir, column):
    curated_df = inputs.curated(spark, sample_dir)
    sample = sorted(audit.stratified_sample(curated_df).collect())
    assert (
        sorted(audit.stratified_sample(curated_df.repartition(5, column)).collect())
        == sample
    )

    sampled_ids = {row.transaction_id for row in sample}
    in_first_half = []
    for rows in strata(sample_dir).values():
        rows.sort(key=lambda row: (row[column], row["transaction_id"]))
        in_first_half += [
            2 * rank < len(rows)
            for rank, row in enumerate(rows)
            if row["transaction_id"] in sampled_ids
        ]
    assert 0.45 < sum(in_first_half) / len(in_first_half) < 0.55


def test_return_rates_solve_for_zero_net_future_value(spark, data_dir):
    entries = query_duckdb_records(data_dir, render_sql("own_ledgers"))
    end_date = max(entry["transaction_date"] for entry in entries)
    cash_flows = defaultdict(list)
    for entry in entries:
        covered_units = float(min(entry["units"], entry["units_before"]))
        units = -entry["qtty"] if entry["transaction_type"] == "buy" else covered_units
        cash_flows[entry["customer_id"]].append(
            (units * entry["price"], (end_date - entry["transaction_date"]).days / 365)
        )
    for holding in query_duckdb_records(data_dir, render_sql("customer_holdings")):
        cash_flows[holding["customer_id"]].append((holding["market_value"], 0))

    def brackets_root(flows, low, high):
        future_values = [
            sum(amount * (1 + rate) ** years for amount, years in flows)
            for rate in (low, high)
        ]
        return future_values[0] * future_values[1] < 0

    results = customers.customer_return_rates(spark, data_dir).collect()
    assert sorted(row.customer_id for row in results) == sorted(
        key for key in cash_flows if min(cash_flows[key])[0] < 0
    )
    for customer_id, invested, returned, rate in results:
        assert invested == pytest.approx(
            -sum(amount for amount, _ in cash_flows[customer_id] if amount < 0)
        )
        assert returned == pytest.approx(
            sum(amount for amount, _ in cash_flows[customer_id] if amount > 0)
        )
        assert (rate is not None) == brackets_root(cash_flows[customer_id], -0.99, 10)
        assert rate is None or brackets_root(
            cash_flows[customer_id], rate - 1e-7, rate + 1e-7
        )


def test_return_rate_over_centuries_does_not_overflow(spark):
    buy_row = make_snapshot_row(
        "T1", make_snapshot_row("")["transaction_date"].replace(year=1024), price=1.0
    )
    sell_row = make_snapshot_row("T2", 1, transaction_type="sell", price=100.0)
    years = (sell_row["transaction_date"] - buy_row["transaction_date"]).days / 365
    (result,) = portfolio.return_rates(
        create_snapshot_df(spark, [buy_row, sell_row])
    ).collect()
    assert result.annual_return == pytest.approx(100 ** (1 / years) - 1, abs=1e-8)
