"""Test the models on holdout data, synthetic patterns and edge cases."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import forecast, rejection_risk, segments
from tallyhouse.queries import customers, inputs
from tallyhouse.queries.statements import render_sql
from tallyhouse.sources.versioned import read_published
from tests.support import (
    assert_same_records,
    query_duckdb_records,
    collect_records,
    make_snapshot_row,
    create_snapshot_df,
)


def test_rejection_risk_ranks_holdout_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    curated_df = inputs.checkpoint_curated(spark, sample_dir, "*")
    scores = rejection_risk.train_and_score(curated_df, f"{tmp_path}/real").collect()
    rejected, approved = (
        np.array([s.risk for s in scores if s[1] == status])
        for status in ("rejected", "approved")
    )
    auc = (rejected[:, None] > approved).mean()
    assert auc > 0.65
    labeled_scores = np.append(rejected, approved)
    assert labeled_scores.mean() == pytest.approx(
        len(rejected) / len(labeled_scores), abs=0.04
    )
    assert read_published(
        spark, f"{tmp_path}/real", "quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.005)

    is_holdout = F.col("transaction_id").isin([row.transaction_id for row in scores])
    expected = pytest.approx({row.transaction_id: row.risk for row in scores})
    status = F.when(is_holdout, "rejected").otherwise(F.col("transaction_status"))
    flipped_df = rejection_risk.train_and_score(
        curated_df.withColumn("transaction_status", status), f"{tmp_path}/flipped"
    )
    assert {row.transaction_id: row.risk for row in flipped_df.collect()} == expected
    reloaded = rejection_risk.RiskModel.load(spark, f"{tmp_path}/real")
    assert {
        row.transaction_id: row.risk
        for row in reloaded.score(curated_df.filter(is_holdout)).collect()
    } == expected


def test_segment_features_match_sql(spark, data_dir):
    features_sql = f"""SELECT
            customer_id, ln(count(*)) AS log_trades, ln(avg(transaction_amount)) AS log_amount,
            ln(1 + (max(max(transaction_date)) OVER () - max(transaction_date))) AS log_idle,
            avg((transaction_type = 'buy')::INT) AS buy_share
        FROM ({render_sql("approved_trades")}) GROUP BY customer_id"""
    segmented = collect_records(customers.customer_segments(spark, data_dir))
    assert {customer.pop("segment") for customer in segmented} == set(range(5))
    assert_same_records(segmented, query_duckdb_records(data_dir, features_sql))


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    matrix = np.array(
        [
            customer[1:]
            for customer in customers.customer_segments(spark, sample_dir).collect()
        ]
    )
    points = matrix[:, :4] / matrix[:, :4].std(axis=0)
    labels = matrix[:, 4].astype(int)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.47 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("count", [1, 3])
def test_segmentation_with_fewer_customers_than_segments(spark, count):
    rows = [
        make_snapshot_row(f"T{i}", i + 1, customer_id=f"C{i}") for i in range(count)
    ]
    segmented = segments.customer_segments(create_snapshot_df(spark, rows)).collect()
    assert sorted(customer.segment for customer in segmented) == list(range(count))


def test_segmentation_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="did not converge"):
        segments.customer_segments(inputs.curated(spark, sample_dir), max_passes=2)


def forecast_from_counts(spark, counts):
    """Return the daily forecast for transaction counts keyed by day offset from 2024-01-01."""
    counts_df = spark.createDataFrame(counts.items(), "offset int, count int")
    curated_df = counts_df.selectExpr(
        "explode(array_repeat(DATE '2024-01-01' + offset, count)) AS transaction_date"
    )
    return [
        row.forecast
        for row in sorted(forecast.forecast_daily_counts(curated_df).collect())
    ]


def test_forecast_uses_full_history_and_is_robust_to_mistyped_year(spark):
    constant_counts = dict.fromkeys(range(730), 50)
    assert forecast_from_counts(spark, constant_counts) == pytest.approx([50] * 56)
    assert (
        min(
            forecast_from_counts(spark, constant_counts | dict.fromkeys(range(200), 20))
        )
        > 51
    )
    assert forecast_from_counts(
        spark, constant_counts | {-365_000: 1}
    ) == pytest.approx([50] * 56, rel=0.1)


def test_forecast_fits_trend_and_seasonality_despite_outlier_and_ignores_holdout(spark):
    def baseline(offset):
        return (100 + offset) * (1 if offset % 7 > 4 else 4)

    counts = {offset: baseline(offset) for offset in range(372)} | {
        200: 200_000,
        380: 50_000,
        399: 1,
    }
    assert forecast_from_counts(spark, counts) == pytest.approx(
        [baseline(offset) for offset in range(372, 428)], rel=0.05
    )
