"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import jaccard_join, queries, statements
from tallyhouse.llm.divide_skip import divide_skip, find_similar_pairs
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    generate_words,
    query_duckdb_rows,
    with_conflicting_columns,
)


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


def find_connected_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return words


def generate_near_duplicate_texts(seed):
    """Generate a large near-duplicate cluster, chains of edits (many with a shared prefix) and very short texts."""
    rng = random.Random(seed)
    texts = [
        apply_random_edits(rng, generate_words(70, "crowd"), rng.randint(0, 3))
        for _ in range(150)
    ]
    for chain_id in range(25):
        words = generate_words(12, "line") * (chain_id % 2) + generate_words(
            rng.choice([12, 30, 200]), chain_id
        )
        for _ in range(rng.randint(1, 8)):
            texts.append(words := apply_random_edits(rng, words, 1))
    texts += [rng.choices("ab", k=rng.randint(0, 9)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@given(
    st.lists(st.sets(st.integers(0, 30)).map(sorted), max_size=25), st.integers(1, 12)
)
def test_divide_skip_counts_match_full_scan(posting_lists, min_count):
    counts = Counter(record for postings in posting_lists for record in postings)
    assert list(divide_skip(posting_lists, min_count)) == sorted(
        item for item in counts.items() if item[1] >= min_count
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.booleans(), st.booleans()),
        max_size=14,
    )
)
def test_find_similar_pairs_returns_all_edges_or_a_spanning_subset(members):
    members.sort(key=lambda member: len(member[0]))
    # Multiples of 64 collide in the bitmaps, so the search must also handle false-positive candidates.
    sets = [64 * np.array(sorted(member[0])) for member in members]
    probes, indexed = (
        np.flatnonzero([member[role] for member in members]) for role in (1, 2)
    )
    edges = all_links([member[0] for member in members], Fraction(3, 5))
    expected = sorted(
        (later, earlier)
        for earlier, later in edges
        if later in probes and earlier in indexed
    )
    all_edges, spanning_edges = (
        [
            edge[:2]
            for edge in find_similar_pairs(sets, probes, indexed, Fraction(3, 5), mode)
        ]
        for mode in (0, 1)
    )
    assert all_edges == expected
    assert find_connected_components(
        len(sets), spanning_edges
    ) == find_connected_components(len(sets), expected)


def test_near_duplicate_cluster_yields_only_spanning_tree_edges():
    sets = [np.append(np.arange(100), 1000 + i) for i in range(3000)]
    all_indices = np.arange(len(sets))
    assert (
        len(
            list(
                find_similar_pairs(
                    sets, all_indices, all_indices, Fraction(17, 20), spanning=True
                )
            )
        )
        == len(sets) - 1
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(2, 0.9)]
)
def test_components_are_exact_when_hot_keys_are_split(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", 400)
    monkeypatch.setattr(jaccard_join, "FULL_GRID_FACTOR", 1)
    monkeypatch.setattr(jaccard_join, "SIEVE_MARGIN", 1)
    texts = generate_near_duplicate_texts(similarity.width)
    sets = [build_shingles(text, similarity.width) for text in texts]
    expected_components = find_connected_components(
        len(texts), all_links(sets, similarity.exact)
    )
    result_df = jaccard_components(create_documents_df(spark, texts), similarity)
    assert sorted(result_df.collect()) == list(
        zip(range(len(texts)), map(len, sets), expected_components)
    )


def test_pairs_include_all_matches_between_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", 250)
    texts = generate_near_duplicate_texts(7)
    sets = [build_shingles(text, 5) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, membership_df = jaccard_pairs(create_documents_df(spark, texts))
    assert sorted(membership_df.collect()) == list(enumerate(canonical_ids))
    assert sorted(pairs_df.collect()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in all_links(sets, Fraction(4, 5))
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_words(23, 1)
    long_text = generate_text(100_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One\ttwo"),
        (5, "one TWO"),
        (5, "one TWO"),
        (None, "one two"),
        (6, "É x"),
        (7, "é x"),
        (None, "alone"),
        (8, long_text),
        (9, f"{long_text} more"),
        (9, "other text"),
        (10, " ".join(words)),
        (11, " ".join(words[:20])),
        (12, " ".join(words[4:])),
    ]
    result_df = jaccard_components(
        with_conflicting_columns(create_documents_df(spark, rows)),
        SimilarityConfig(4, 0.85),
    )
    assert Counter(result_df.collect()) == Counter(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (5, 1, 4),
            (None, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (None, 1, None),
            (8, 99_997, 8),
            (9, 99_998, 8),
            (9, 1, 9),
            (10, 20, 10),
            (11, 17, 10),
            (12, 16, 12),
        ]
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    text = generate_text(80, 3)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, "other"),
        (8, None),
        (9, None),
    ]
    input_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 7, 8, 9]


def test_handles_empty_table(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb_rows(
        sample_dir, "documents", statements.NEAR_DUPLICATE_COMPONENTS
    )
    assert (
        sorted(queries.near_duplicate_components(spark, sample_dir).collect())
        == expected
    )
