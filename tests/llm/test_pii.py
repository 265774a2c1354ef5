"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.pii import (
    find_personal_data,
    fit_tagger,
    fit_tagger_on_synthetic_data,
    find_pattern_spans,
    redact_personal_data,
)
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.skip_chain import propagate_beliefs
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_parquet_records

ANNOTATED_COLUMNS = (
    "text string, spans array<struct<kind string, start long, end long>>"
)


def find_expected_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        luhn_digits = "".join(
            str(digit * (1 + index % 2))
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return (
            16 <= len(extract_digits(candidate)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return fit_tagger_on_synthetic_data(read_table(spark, sample_dir, "documents"))


@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+ -(0é٣",
                "a@b.c",
                "1.2",
                "256",
                "0099",
                "+1 555",
                "4111 1111",
                "11111111",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_expected_spans(
        "".join(fragments)
    )


def test_pattern_matching_takes_linear_time_on_repeated_characters():
    text = f"{'a' * 500_000}@ {'1' * 500_000} {'0' * 9_000}1.2.3.4"
    assert find_pattern_spans(text) == [("ip", 1_000_003, len(text))]


def test_belief_propagation_is_exact_on_trees_and_approximate_with_cycles():
    rng = np.random.default_rng(1)
    unary_scores = rng.normal(size=(3, 5))
    pairwise_scores = rng.normal(size=(2, 3, 3)) / 2
    chain_edges = np.array([[0, 1, 3], [1, 2, 4]])
    for skip_edges, tolerance in (([[0], [3]], 1e-9), ([[0, 2], [3, 4]], 0.01)):
        edges, exact = (chain_edges, np.array(skip_edges)), np.zeros((3, 5))
        for labels in map(np.array, product(range(3), repeat=5)):
            edge_score = sum(
                scores[labels[nodes[0]], labels[nodes[1]]].sum()
                for scores, nodes in zip(pairwise_scores, edges)
            )
            exact[labels, range(5)] += np.exp(
                unary_scores[labels, range(5)].sum() + edge_score
            )
        assert propagate_beliefs(unary_scores, edges, pairwise_scores, passes=8)[
            0
        ] == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_context_propagates_to_distant_mentions_only_within_document(spark, tagger):
    mention = "the parcel for Quorvald is here"
    texts = [
        f"we wrote to Dr. Quorvald today {generate_text(100_000, 1)} {mention}",
        mention,
        f"we took the train to the city of Quorvald and {mention}",
    ]
    results = collect_by_id(
        find_personal_data(create_documents_df(spark, texts).coalesce(1), tagger)
    )
    assert results[0].redacted == texts[0].replace("Quorvald", "[NAME]")
    assert results[1].spans == results[2].spans == []


def test_redacts_entire_credential_and_preserves_trailing_text(spark, tagger):
    # All of these credentials are synthetic test data.
    cases = [
        ("secret={} and so on", "q8Zr2LmT9x/K7MdWnG/bPxRfi+CY3v0Hs5JkEy=="),
        (
            "Authorization: Bearer {} is used",
            "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.k3Lq9ZtW0xRm7VbN2c",
        ),
        ("password: {}. The next sentence is plain.", "Wr0kb4dim&3xq!z#7"),
        ('api_key = "{}", then', "ab12-test-9fQ2mZx81LpW0vTr7YbN3cKd"),
        ("token={}&page=2 is the link", "a81Kd93jfLq0s7Zx"),
        ("token={} is long", "/".join(["a81Kd93jfLq0s7Zx"] * 10_000)),
    ]
    results = collect_by_id(
        find_personal_data(
            create_documents_df(
                spark, [template.format(value) for template, value in cases]
            ),
            tagger,
        )
    )
    for doc_id, (template, _) in enumerate(cases):
        assert (results[doc_id].redacted, len(results[doc_id].spans)) == (
            template.format("[SECRET]"),
            1,
        )


def test_detects_names_and_credentials_without_capitalization(spark, tagger):
    # All of these names and passwords are synthetic test data.
    cases = [
        ('password = "{0}"', "correcthorse", "[SECRET]"),
        ("The password is {0}", "swordfish", "[SECRET]"),
        ("my name is {0}", "john smith", "[NAME]"),
        ("你好，我的名字是{0}。昨天{0}去了学校。", "王小明", "[NAME]"),
        ("مرحبا اسمي {0}.", "محمد علي", "[NAME]"),
        ("नमस्ते मेरा नाम {0} है", "राहुल शर्मा", "[NAME]"),
    ]
    expected = {
        template.format(value): template.format(placeholder)
        for template, value, placeholder in cases
    }
    repeated_name_template = "we wrote to Dr. {} today and the parcel for {} is here"
    expected[repeated_name_template.format("Quorvald", "quorvald")] = (
        repeated_name_template.format("[NAME]", "[NAME]")
    )
    common_word_template = "we wrote to Mr. {} about" + " the brown dog and" * 30
    expected[common_word_template.format("Brown")] = common_word_template.format(
        "[NAME]"
    )
    expected |= {
        text: text
        for text in (
            "The password is required",
            "the parcel for quorvald is here",
            "今天天气很好。",
        )
    }
    result_df = find_personal_data(create_documents_df(spark, list(expected)), tagger)
    assert dict(result_df.select("text", "redacted").collect()) == expected


def test_tagger_learns_to_label_arbitrary_tokens_from_annotations(spark):
    # The names are synthetic test data.
    training_rows = [
        (f"ask {name} about it", [("name", 4, 4 + len(name))])
        for name in generate_text(50, 1).split()
    ]
    model = fit_tagger(create_df(spark, ANNOTATED_COLUMNS, training_rows))
    result_df = find_personal_data(
        create_documents_df(spark, ["ask quorvald about it"]), model
    )
    assert result_df.first().redacted == "ask [NAME] about it"


def test_tagger_accuracy_on_unseen_examples(spark, sample_dir):
    passages = [
        document["text"][:400]
        for document in read_parquet_records(sample_dir, "documents")
    ]
    training_rows = [
        *generate_synthetic_examples(passages[:700], 1500, seed=1),
        (None, None),
        ("no spans", None),
    ]
    model = fit_tagger(create_df(spark, ANNOTATED_COLUMNS, training_rows))
    texts, spans = zip(*generate_synthetic_examples(passages[700:], 300, seed=2))
    rows = find_personal_data(create_documents_df(spark, texts), model).collect()
    predicted = {
        (row.doc_id, *span)
        for row in rows
        for span in row.spans
        if span.kind in ("name", "secret")
    }
    expected = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    assert len(predicted & expected) > 0.88 * max(len(predicted), len(expected))


def test_redaction_handles_edge_case_rows(spark, tagger):
    text = '😀 jo@1.2.3.4, +1 (555) 010-0199 or 4111-1111-1111-1111 and token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" too'
    redacted = '😀 [EMAIL], [PHONE] or [CARD] and token = "[SECRET]" too'
    clean = "at 999.1.1.1 with 4111-1111-1111-1112"
    rows = [
        (1, None, None),
        (2, "", 0),
        (None, text, 1),
        (None, text, 1),
        (3, clean, None),
    ]
    input_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, n_chars long", rows)
    )
    result_df = redact_personal_data(input_df, tagger)
    assert result_df.dtypes == input_df.dtypes
    assert [row[:3] for row in result_df.orderBy("doc_id").collect()] == [
        *[(None, redacted, len(redacted))] * 2,
        (1, None, None),
        (2, "", 0),
        (3, clean, len(clean)),
    ]


def test_handles_empty_inputs(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        find_personal_data(
            empty_df, fit_tagger_on_synthetic_data(empty_df, examples=50)
        ).collect()
        == []
    )
    untrained_tagger = fit_tagger(create_df(spark, ANNOTATED_COLUMNS, []))
    assert (
        find_personal_data(create_documents_df(spark, ["Dr. Who"]), untrained_tagger)
        .first()
        .spans
        == []
    )


def test_query_returns_all_pattern_matches_with_few_false_positives(spark, sample_dir):
    results = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    false_positives = 0
    for document in read_parquet_records(sample_dir, "documents"):
        row, spans = results[document["doc_id"]], find_expected_spans(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        false_positives += bool(row.spans) and not re.search("[0-9]", document["text"])
    assert false_positives <= 0.003 * len(results)
