"""Tests for license scanning, compared with brute-force matching."""

import random

import pytest

from tallyhouse.llm import license_scan, queries
from tallyhouse.llm.license_scan import MatchConfig, scan_licenses
from tallyhouse.llm.license_templates import LICENSES, load_license_templates
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_parquet_records

FILLER = generate_text(50, 1)
MIT, BSD_2, BSD_3 = (
    LICENSES[name][1][-1] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
)
GPL_2, GPL_3 = (LICENSES[name][1][-1] for name in ("GPL-2.0", "GPL-3.0"))
TEMPLATE_COLUMNS = "license string, category string, text string"

CASES = [
    ("All rights reserved", ["All-Rights-Reserved"], "proprietary"),
    (
        f"{FILLER}\n# "
        + MIT.upper().replace("\n", "\n# ").replace("PERSON ", "HUMAN "),
        ["MIT"],
        "permissive",
    ),
    (f"{BSD_2} {FILLER}", ["BSD-2-Clause"], "permissive"),
    (f"{FILLER} {BSD_3}", ["BSD-3-Clause"], "permissive"),
    (GPL_2, ["GPL-2.0"], "copyleft"),
    (f"{GPL_2} {FILLER} {GPL_3}", ["GPL-2.0", "GPL-3.0"], "copyleft"),
    (
        f"{MIT} {generate_text(100_000, 2)} Licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (MIT[: len(MIT) // 2], [], None),
    (f" {FILLER} ".join(MIT.split(",")), [], None),
    (
        "She reserved a table, read about all rights and renewed her license at MIT.",
        [],
        None,
    ),
    ("two words", [], None),
    ("", [], None),
    (None, [], None),
]


def test_detects_license_notices_and_handles_edge_cases(spark):
    rows = [*enumerate(text for text, _, _ in CASES), (None, MIT), (None, MIT)]
    results = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows)),
        load_license_templates(spark),
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        _, licenses, category = CASES[1 if row.doc_id is None else row.doc_id]
        assert (row.has_license, row.licenses, row.category) == (
            bool(licenses),
            licenses,
            category,
        ), row.doc_id


def test_lsh_banding_matches_brute_force(spark):
    rng = random.Random(1)
    templates = {
        f"L{size}": generate_words(size, size)
        for size in (3, 5, 11, 19, 35, 66, 67, 200)
    }
    texts, expected = [], []
    for doc_id in range(160):
        name, words = rng.choice(list(templates.items()))
        mutated_words = ["changed" if rng.random() < 0.04 else word for word in words]
        template_shingles, doc_shingles = (
            set(zip(tokens, tokens[1:], tokens[2:]))
            for tokens in (words, mutated_words)
        )
        containment = len(template_shingles & doc_shingles) / len(template_shingles)
        texts.append(
            " ".join(
                [
                    *generate_words(doc_id, "before"),
                    *mutated_words,
                    *generate_words(doc_id % 7, "after"),
                ]
            )
        )
        expected.append(([name], containment) if containment >= 0.85 else ([], 0))
    template_rows = [
        (name, None, " ".join(words)) for name, words in templates.items()
    ] * 2 + [("none", None, None)]
    results = collect_by_id(
        scan_licenses(
            create_documents_df(spark, texts),
            create_df(spark, TEMPLATE_COLUMNS, template_rows),
        )
    )
    assert [
        (results[doc_id].licenses, results[doc_id].containment)
        for doc_id in range(len(texts))
    ] == expected


def test_band_count_meets_target_recall_at_minimum_similarity():
    windows = MatchConfig(containment=0.8, rows_per_band=2, recall=0.999).windows(
        16, [20, 30]
    )
    miss_probability = 1 - (16 / 52) ** 2
    assert (
        miss_probability**windows.bands
        <= 0.001
        < miss_probability ** (windows.bands - 1)
    )


def test_handles_empty_inputs_and_rejects_oversized_catalogue(spark, monkeypatch):
    assert (
        scan_licenses(
            create_documents_df(spark, []), load_license_templates(spark)
        ).collect()
        == []
    )
    empty_templates_df = create_df(spark, TEMPLATE_COLUMNS, [])
    assert scan_licenses(
        create_documents_df(spark, [MIT]), empty_templates_df
    ).collect() == [(0, False, [], None, 0)]
    monkeypatch.setattr(license_scan, "MAX_CATALOGUE_SHINGLES", 10)
    with pytest.raises(ValueError, match="in parts"):
        scan_licenses(create_documents_df(spark, [MIT]), load_license_templates(spark))


def test_query_detects_notices_in_sample_data(spark, sample_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "MIT": "MIT License",
    }
    results = collect_by_id(queries.document_licenses(spark, sample_dir))
    for document in read_parquet_records(sample_dir, "documents"):
        expected = [name for name, text in notices.items() if text in document["text"]]
        assert results[document["doc_id"]].licenses == expected
