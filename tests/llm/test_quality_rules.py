"""Tests for the quality rules, compared with plain Python counts and the sample labels."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import (
    BASE_COUNTS,
    QualityRules,
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_profiles,
)
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_parquet_records


def compute_expected_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_prose(word_count, seed, stopwords=("the", "of", "and")):
    """Generate synthetic text with about a third of its words drawn from `stopwords`."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(stopwords) if rng.random() < 0.35 else word
        for word in generate_words(word_count, seed)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(generate_prose(200, seed), "en") for seed in range(20)] + [
        ("### $$$ " * 300, "en")
    ]
    rows += [
        (generate_prose(200, seed, ("der", "und")), "de") for seed in range(20, 40)
    ]
    rows += [(None, "xx"), ("123", "yy"), ("no language", None)]
    return build_language_profiles(
        with_conflicting_columns(create_df(spark, "text string, lang string", rows)),
        common_words=3,
    )


def test_jensen_shannon_distance():
    distributions = np.array([[0.5, 0.5, 0], [0, 0, 1], [1, 0, 0]])
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    assert jensen_shannon_distance(distributions, distributions[0]) == pytest.approx(
        expected
    )


def test_profiles_count_every_word_and_ignore_junk_characters(profiles):
    assert [profile.language for profile in profiles] == ["de", "en"]
    counts = Counter(
        word for seed in range(20) for word in generate_prose(200, seed).split()
    )
    assert sorted(profiles[1].word_shares[:3] * 4000) == pytest.approx(
        sorted(dict(counts.most_common(3)).values())
    )
    assert np.count_nonzero(profiles[1].char_shares) == 2


def test_counts_match_reference_on_edge_case_texts(spark, profiles, like_a_cluster):
    rng = random.Random(1)
    texts = [None, "", " \n \n ", "a a a a", "x\r\nx\nx\r\n", generate_text(200_000, 1)]
    texts += [
        "".join(rng.choices("ab#é😀\xa0\x1c  \n\x0b", k=rng.randint(1, 300)))
        for _ in range(200)
    ]
    results = collect_by_id(
        apply_quality_rules(
            with_conflicting_columns(create_documents_df(spark, texts)), profiles
        )
    )
    for doc_id, text in enumerate(texts):
        counts = compute_expected_counts(text)
        assert tuple(results[doc_id][name] for name in BASE_COUNTS) == counts
        assert results[doc_id].base_failed == (
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        )
    assert (results[0].kept, results[0].nearest_lang, results[0].char_distance) == (
        False,
        None,
        None,
    )


def test_divergence_in_any_histogram_rejects_document(spark, profiles):
    valid_text = generate_prose(150, 99)
    texts = [
        valid_text,
        generate_prose(150, 98, ("der", "und")),
        valid_text.upper(),
        generate_text(150, 99),
        "12345 " * 60,
    ]
    results = collect_by_id(
        apply_quality_rules(create_documents_df(spark, texts), profiles)
    )
    assert [
        (results[doc_id].nearest_lang, results[doc_id].kept) for doc_id in (0, 1)
    ] == [("en", True), ("de", True)]
    assert all(
        results[doc_id].diverges and not results[doc_id].kept for doc_id in (2, 3, 4)
    )


def test_short_documents_skip_histogram_checks(spark, profiles):
    documents_df = create_documents_df(spark, [(1, "### $$$ %%%"), (1, "### $$$ %%%")])
    assert [
        row.kept
        for row in apply_quality_rules(
            documents_df, profiles, QualityRules(min_words=1)
        ).collect()
    ] == [True] * 2


def test_only_base_rules_apply_without_profiles(spark):
    assert (
        build_language_profiles(create_df(spark, "text string, lang string", [])) == []
    )
    assert (
        apply_quality_rules(
            create_documents_df(spark, [generate_text(60, 1).upper()]), []
        )
        .first()
        .kept
    )
    assert apply_quality_rules(create_documents_df(spark, []), []).collect() == []


def test_query_matches_sample_labels(spark, sample_dir):
    results = collect_by_id(queries.quality_rule_verdicts(spark, sample_dir))
    for document in read_parquet_records(sample_dir, "documents"):
        assert results[document["doc_id"]][1:6] == compute_expected_counts(
            document["text"]
        )
    eligible_labels = [
        label
        for label in read_parquet_records(sample_dir, "labels")
        if not results[label["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [
                results[label["doc_id"]].kept == label["quality"]
                for label in eligible_labels
            ]
        )
        > 0.98
    )
