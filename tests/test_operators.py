"""Test the generic operators on input split into many small partitions."""

import math
import statistics
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import bloom, ordering, tallies
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.operators.median import daily_median
from tallyhouse.operators.ranking import first_per_key
from tests import brute_force
from tests.support import settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_max_partition_size(df):
    return max(
        Counter(row[0] for row in df.select(F.spark_partition_id()).collect()).values()
    )


def test_first_per_key_limits_before_shuffle(spark, capsys):
    result_df = first_per_key(
        spark.range(100).withColumn("key", F.col("id") % 3), ["key"], [F.desc("id")]
    )
    assert sorted(result_df.collect()) == [(97, 1), (98, 2), (99, 0)]
    result_df.explain()
    assert "1, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, how):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(3000).withColumn("key", key)
    lookup_df = spark.range(0, 2000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = salted_lookup_join(df, lookup_df, ["key"], spread_by="id", how=how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )
    assert get_max_partition_size(joined_df) < 700


def test_salted_join_sizes_salt_buckets_per_hot_key(spark):
    keys_df = spark.range(3).toDF("key")
    hashes = dict(keys_df.select("key", F.xxhash64("key")).collect())
    df = spark.range(9000).withColumn("key", F.col("id") % 3)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        joined_df = salted_lookup_join(
            df, keys_df, ["key"], spread_by="id", hot={hashes[0]: 5000, hashes[1]: 11}
        )
        partitions_per_key = Counter(
            key
            for key, _ in set(joined_df.select("key", F.spark_partition_id()).collect())
        )
    assert (
        partitions_per_key[2] == 1 < partitions_per_key[1] <= 16 < partitions_per_key[0]
    )


def test_bloom_prefilter_keeps_all_matches_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in bloom.bloom_prefilter(
            spark.range(50_000), spark.range(0, 50_000, 100)
        ).collect()
    }
    assert set(range(0, 50_000, 100)) <= candidate_ids and len(candidate_ids) < 700


def test_sort_by_day_splits_skewed_day_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_PARTITION", 10)
    df = spark.range(4000).selectExpr(
        "id", "DATE '0202-01-01' + int(if(id % 2 = 0, 500, id)) AS day"
    )
    sorted_df = ordering.sort_by_day(
        df, "day", "id", ordering.count_rows_by_day(df, "day") | {None: 99}
    )
    assert [row.day for row in sorted_df.collect()] == sorted(
        row.day for row in df.collect()
    )
    assert get_max_partition_size(sorted_df) < 600


def test_running_calculations_cross_partition_boundaries(spark):
    df = spark.range(500).withColumn("key", F.lit("hot")).repartition(5)
    sequenced_df = ordering.sort_with_sequence(df, ["key", "id"])
    is_marked = (F.col("id") % 170) == 20
    result_df = ordering.with_row_number(sequenced_df, "number")
    result_df = ordering.with_preceding_count(result_df, "marks", is_marked)
    result_df = ordering.with_last_preceding_value(
        result_df, "last_mark", is_marked, F.col("id")
    )

    assert get_max_partition_size(sequenced_df) < 100
    for row in result_df.collect():
        prior_marks = range(20, row.id, 170)
        assert (row.number, row.marks, row.last_mark) == (
            row.id + 1,
            len(prior_marks),
            max(prior_marks, default=None),
        )


def test_daily_median(spark):
    rng = Random(0)
    sizes = enumerate([1, 2, 3, 400], 1)
    prices = {
        date(2024, 1, day): rng.choices([1.0, 2.0, 7.5, 9.0], k=size)
        for day, size in sizes
    }
    prices[date(2024, 2, 1)] = [rng.random() for _ in range(301)]
    rows = [(day, price, i) for day in prices for i, price in enumerate(prices[day])]
    medians_df = daily_median(
        spark.createDataFrame(rows, "day date, price double, id int"),
        "day",
        "price",
        "id",
    )
    assert dict(medians_df.collect()) == {
        day: statistics.median(values) for day, values in prices.items()
    }


@pytest.mark.parametrize("extreme", [1e30, 1.7e308, math.inf, 5e-324])
def test_retracted_row_does_not_affect_totals(spark, extreme):
    def aggregate(*rows):
        tallies_df = tallies.to_signed_tallies(
            spark.createDataFrame(rows, "amount double, sign int"),
            [],
            "amount",
            F.col("sign"),
        )
        return tuple(
            tallies.merge_tallies(tallies_df, [])
            .select(tallies.total_count(), tallies.total_amount())
            .first()
        )

    assert aggregate((0.1, 1), (extreme, 1), (0.2, 1), (extreme, -1)) == (2, 0.3)
    assert aggregate((0.1, 1), (extreme, 1), (0.1, -1)) == (
        1,
        pytest.approx(extreme, rel=1e-14, abs=0),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).withColumn("key", F.format_string("T%d", "id"))
    bloom_filter = bloom.build_bloom_filter(keys_df.filter("id < 20000"), "key", 20_000)
    matches_df = bloom.probe_bloom_filter(keys_df, "key", bloom_filter, "found").filter(
        "found"
    )
    assert matches_df.filter("id < 20000").count() == 20_000
    assert matches_df.filter("id >= 20000").count() < 0.003 * 40_000


@pytest.mark.parametrize("shape", ["sorted chain", "shuffled chain", "star", "random"])
def test_connected_components(spark, shape):
    rng = Random(0)
    nodes = [f"N{i:03}" for i in range(300)] + ["ｚ", "𐌵"]
    if shape != "sorted chain":
        rng.shuffle(nodes)
    edges = {
        "star": [("𐌵", node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(200)],
    }.get(shape, list(zip(nodes, nodes[1:])))
    rng.shuffle(edges)

    actual = connected_components(
        spark.createDataFrame(edges, "one string, other string")
    ).collect()
    expected = [
        (node, root)
        for node, root in brute_force.find_connected_components(nodes, edges).items()
        if node != root
    ]
    assert sorted(actual) == sorted(expected)
