"""Tests for the DataFrame helpers shared by the corpus operators."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import frames
from tallyhouse.llm.text import decode_strings


def test_sample_is_bounded_per_class_and_ignores_partitioning_and_duplicates(spark):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'common' END AS label",
        "least(id, 10000) AS value",
    )
    sample = frames.sample_per_class(df, "label", "value", 50)
    assert {label: len(set(values)) for label, values in sample.items()} == {
        "common": 50,
        "rare": 5,
    }
    assert (
        frames.sample_per_class(df.distinct().repartition(3), "label", "value", 50)
        == sample
    )
    with pytest.raises(ValueError, match="distinct values"):
        frames.sample_per_class(df, "value", "label", 50)


def test_computed_columns_are_evaluated_once_when_filtered_and_handle_invalid_utf8(
    spark, capsys
):
    # The second value is intentionally invalid UTF-8.
    input_df = spark.sql(
        "SELECT string(unhex(bytes)) AS text FROM VALUES ('61'), ('61FF'), (NULL) AS given(bytes)"
    )
    decoded_df = frames.add_computed_columns(
        input_df, "text", lambda column: {"read": decode_strings(column)}, "read string"
    )
    decoded_df = decoded_df.filter("read != ''")
    decoded_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert decoded_df.select(F.collect_list("read")).first()[0] == ["a", "a�"]
