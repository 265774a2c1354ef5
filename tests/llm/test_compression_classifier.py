"""Tests for the compression classifier, evaluated by held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.compression_classifier import fit_compression_model, score_quality
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_parquet_records

LABEL_COLUMNS = "doc_id long, quality int"


def generate_class_text(label, seed, num_words=80):
    """Generate text from a vocabulary specific to the class label."""
    return " ".join(
        random.Random(seed).choices(generate_words(300, label), k=num_words)
    )


def test_query_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    results = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in results.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in results.values())
    labelled = [
        (results[label["doc_id"]], label["quality"])
        for label in read_parquet_records(sample_dir, "labels")
    ]
    held_out = [(row, quality) for row, quality in labelled if row.held_out]
    assert np.mean([row.predicted == quality for row, quality in held_out]) > 0.95
    assert np.mean([(row.score - quality) ** 2 for row, quality in held_out]) < 0.04

    is_held_out = F.col("doc_id").isin([row.doc_id for row, _ in held_out])
    flipped = F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == results


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, generate_class_text(doc_id % 2, doc_id)) for doc_id in range(60)]
    rows += [rows[0], (None, rows[1][1]), (60, None), (61, "")]
    rows += [
        (62, generate_class_text(1, 0, 100_000)),
        (63, generate_class_text(0, 0, 9_000)),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(62)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (99, 1),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    model = fit_compression_model(
        documents_df, with_conflicting_columns(create_df(spark, LABEL_COLUMNS, labels))
    )
    scored_df = score_quality(documents_df, model)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scored_df.count() == len(rows)
    assert scores[None] == scores[1] and 0 <= scores[60] == scores[61] <= 1
    assert max(scores[0], scores[63]) < 0.3 and min(scores[1], scores[62]) > 0.7


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, score):
    documents_df = create_documents_df(spark, ["one", "two"])
    model = fit_compression_model(documents_df, create_df(spark, LABEL_COLUMNS, labels))
    assert [
        row.score for row in score_quality(documents_df, model).collect()
    ] == pytest.approx([score] * 2)
    assert score_quality(create_documents_df(spark, []), model).collect() == []
