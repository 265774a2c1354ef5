"""Tests for language identification: kernel values against reference n-gram sets, and held-out accuracy."""

import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    SpectrumKernel,
    fit_language_model,
    identify_language,
    keep_known_languages,
)
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)
from tests.support import read_parquet_records

COLUMNS = "doc_id long, text string, lang string"


def test_kernel_counts_shared_ngrams():
    def extract_ngrams(text):
        padded = " " + re.sub(r"[\W\d]+", " ", f"{text.lower()} ").lstrip()
        return {
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        }

    texts = [
        "The cat, the hat",
        "a",
        "  chat et 12 chapeaux!",
        "Käse käse",
        "b",
        "that",
    ] * 2
    kernel = SpectrumKernel(bits=20)
    presence = np.concatenate(list(kernel.presence(*kernel.passages(texts)[:2])))
    unit_vectors = presence / np.sqrt(presence.sum(axis=1, keepdims=True))
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(left & right) / math.sqrt(len(left) * len(right)) for right in ngram_sets]
        for left in ngram_sets
    ]
    assert kernel.project(*kernel.passages(texts)[:2], unit_vectors.T) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_query_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    results = collect_by_id(queries.document_languages(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in results.items()
    )
    labelled = [
        (results[document["doc_id"]], document["lang"])
        for document in read_parquet_records(sample_dir, "documents")
    ]
    assert (
        np.mean([row.lang_pred == lang for row, lang in labelled if row.held_out])
        > 0.98
    )

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in results.values() if row.held_out]
    )
    masked_lang = F.when(is_held_out, "xx").otherwise(F.col("lang"))
    masked_df = read_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_lang
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    for doc_id, row in collect_by_id(
        queries.document_languages(spark, str(tmp_path))
    ).items():
        assert (row.lang_pred, row.score) == (
            results[doc_id].lang_pred,
            pytest.approx(results[doc_id].score, abs=1e-4),
        )


def test_handles_edge_case_rows(spark, sample_dir):
    model = fit_language_model(
        read_table(spark, sample_dir, "documents"), texts_per_language=100
    )
    english, german = (
        " ".join(
            document["text"]
            for document in read_parquet_records(sample_dir, "documents")
            if document["lang"] == lang
        )
        for lang in ("en", "de")
    )
    rows = [
        (1, None, "en"),
        (2, "", "en"),
        (3, "12 ## \u0301", "en"),
        (4, "совсем другой язык " * 9, "en"),
    ]
    rows += [(5, english[:20_000] + german, None), *[(None, english[:300], "fr")] * 2]
    input_df = with_conflicting_columns(create_df(spark, COLUMNS, rows))
    results = collect_by_id(identify_language(input_df, model))
    assert [
        (results[doc_id].lang_pred, results[doc_id].score) for doc_id in (1, 2, 3)
    ] == [("und", 0)] * 3
    assert results[4].lang_pred in model.languages and results[4].score < 0.2
    filtered_df = keep_known_languages(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert sorted((row.lang, row.score) for row in filtered_df.collect()) == [
        ("de", "extra"),
        *[("fr", "extra")] * 2,
    ]


def test_handles_no_usable_training_data(spark):
    model = fit_language_model(
        create_df(spark, COLUMNS, [(1, "words", None), (2, None, "en")])
    )
    assert identify_language(create_documents_df(spark, ["words"]), model).first()[
        2:
    ] == ("und", 0)
    assert keep_known_languages(
        create_documents_df(spark, ["words", "12"]), model
    ).collect() == [(0, "words")]
    assert (
        identify_language(
            create_documents_df(spark, []),
            fit_language_model(create_df(spark, COLUMNS, [])),
        ).collect()
        == []
    )


def test_breaks_language_ties_alphabetically(spark):
    df = create_df(spark, COLUMNS, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        row.lang_pred for row in identify_language(df, fit_language_model(df)).collect()
    } == {"a"}
