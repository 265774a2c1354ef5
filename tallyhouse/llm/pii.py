"""Detect and redact personally identifiable information (PII).

Regular expressions detect email addresses, IP addresses, card numbers and phone numbers. A skip-chain conditional
random field (`skip_chain`) detects PII with no fixed format: personal names and credentials. Its skip edges link the
mentions of a word throughout a document, so a name identified once is also detected where local context is too weak.
"""

import string
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import add_computed_columns, sample_excerpt, sample_per_class
from tallyhouse.llm.pii_examples import Span, generate_synthetic_examples
from tallyhouse.llm.skip_chain import Graph, SkipChainModel, fit_skip_chain
from tallyhouse.llm.text import (
    CodePoints,
    decode_strings,
    hash_spans,
    mix_hashes,
    find_runs,
)


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0


def _char_run_pattern(char_class: str) -> str:
    """Build a pattern like `[char_class]+` that avoids quadratic time by not retrying inside a failed run."""
    return rf"(?:\G|(?<![{char_class}]))[{char_class}]++"


# Maps each PII type to its regex, its prefilter characters (a text must contain at least one) and its validator.
PII_PATTERNS = {
    "email": (
        _char_run_pattern("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
    ),
    "ip": (
        _char_run_pattern("0-9") + r"(?:\.[0-9]++){3}",
        string.digits,
        _is_ip_address,
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", string.digits, _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}
LABELS = (None, "name", "secret")
PII_TYPES = (*PII_PATTERNS, *LABELS[1:])

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_UNDERSCORE = 8
_UNCASED = 16
_UNSPACED = 32
_MARK = 64
# Scripts that don't delimit names with spaces are tokenized per character: ideographs, kana, Hangul, Thai and similar.
_UNSPACED_LETTER = regex.compile(
    r"[\p{East_Asian_Width=Wide}\p{Line_Break=Complex_Context}]"
)
_LENGTH_BIN_EDGES = np.array([2, 3, 4, 8, 12, 16, 20, 21, 32])
# A credential may contain symbols. It ends at a space, quote, bracket, the next `&key=` or sentence punctuation.
_SECRET_TAIL = regex.compile(
    r"(?:[\w+/=@#$%^*~-]|[.:!?]++(?=\w)|[&;](?!\w++=[^\s=])(?=\w))*+", regex.ASCII
)
_SECRET_HEAD = regex.compile(r"(?:\w++[+-])*+", regex.ASCII | regex.REVERSE)


def fit_tagger(
    annotated: DataFrame, max_examples: int = 2_000, max_chars: int = 10_000
) -> SkipChainModel:
    """Train the tagger on `text` and its `spans` (`kind`, `start`, `end`), using only name and secret spans.

    Training uses a bounded sample: at most `max_examples` texts of at most `max_chars` characters. Null `spans` are
    treated as empty.
    """
    short_texts = annotated.where(F.length("text") <= max_chars)
    examples_df = short_texts.select(
        F.lit(0).alias("class"), F.struct("text", "spans").alias("example")
    )
    sample = sample_per_class(examples_df, "class", "example", max_examples).get(0, [])
    return _fit_on_examples(
        (text, [(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in sample
    )


def fit_tagger_on_synthetic_data(
    documents: DataFrame, examples: int = 2_000, excerpt_chars: int = 600
) -> SkipChainModel:
    """Train the tagger without annotations by injecting synthetic names and credentials into a corpus sample.

    The sample is one excerpt of up to `excerpt_chars` from each of at most `examples` texts. It may be empty.
    """
    excerpts = documents.select(
        F.lit(0).alias("class"),
        sample_excerpt(F.col("text"), F.lit(excerpt_chars)).alias("text"),
    )
    return _fit_on_examples(
        generate_synthetic_examples(
            sample_per_class(excerpts, "class", "text", examples).get(0, []), examples
        )
    )


def find_personal_data(
    documents: DataFrame, model: SkipChainModel, min_confidence: float = 0.6
) -> DataFrame:
    """Add PII `spans` and the `redacted` text to every row, replacing existing columns of those names.

    A span has a `kind`, and a `start` and exclusive `end` in code points. Spans are ordered by PII_TYPES, then by
    start. Regex matches are leftmost and don't overlap within a kind; matches that fail validation are dropped.
    Outside those matches, the tagger adds runs of tokens whose label probability is at least `min_confidence`
    (which must exceed 0.5). A secret span is expanded to the whole enclosing value so that no part of a key leaks.

    In `redacted`, each span is replaced with a placeholder such as `[EMAIL]`, and overlapping spans share the first
    span's placeholder. A null or empty text has no spans and is left unchanged.
    """

    def detect_and_redact(column: pa.Array) -> dict:
        texts = decode_strings(column)
        spans_by_text = [find_pattern_spans(text) for text in texts]
        for text_index, span in _predict_spans(
            texts, spans_by_text, model, min_confidence
        ):
            spans_by_text[text_index].append(span)
        redacted = pa.array(
            map(_redact, texts, spans_by_text), pa.string(), size=len(texts)
        )
        return {
            "spans": spans_by_text,
            "redacted": pc.if_else(column.is_valid(), redacted, None),
        }

    return add_computed_columns(
        documents,
        "text",
        detect_and_redact,
        "spans array<struct<kind string, start long, end long>>, redacted string",
    )


def redact_personal_data(
    documents: DataFrame, model: SkipChainModel, min_confidence: float = 0.6
) -> DataFrame:
    """Redact PII in `text` and update `n_chars` if present, preserving all rows and columns."""
    detected = find_personal_data(
        documents.select("text", F.struct("*").alias("row")), model, min_confidence
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in documents.columns:
        length = F.length("redacted").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return detected.select(row.alias("row")).select("row.*")


def find_pattern_spans(text: str) -> list[Span]:
    return [
        (kind, *match.span())
        for kind, (pattern, prefilter_chars, is_valid) in PII_PATTERNS.items()
        if any(character in text for character in prefilter_chars)
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _redact(text: str, spans: list[Span]) -> str:
    parts, prev_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        parts += (
            [text[prev_end:start], f"[{kind.upper()}]"] if start >= prev_end else []
        )
        prev_end = max(prev_end, end)
    return "".join([*parts, text[prev_end:]])


def _fit_on_examples(examples: Iterable[tuple[str, list[Span]]]) -> SkipChainModel:
    texts, spans_by_text = zip(("", []), *examples)
    characters = CodePoints(texts)
    graph, starts, _ = _build_graph(
        characters, [find_pattern_spans(text) for text in texts]
    )
    labels = np.zeros(len(characters.points), np.int8)
    for offset, spans in zip(characters.bounds, spans_by_text):
        for kind, start, end in spans:
            labels[offset + start : offset + end] = (
                LABELS.index(kind) if kind in LABELS else 0
            )
    return fit_skip_chain(graph, labels[starts], len(LABELS))


def _predict_spans(
    texts: Sequence[str],
    excluded_spans: Sequence[list[Span]],
    model: SkipChainModel,
    min_confidence: float,
) -> list[tuple[int, Span]]:
    """Return (text index, span) for each run of chained tokens that reach `min_confidence` for the same label."""
    characters = CodePoints(texts)
    graph, starts, ends = _build_graph(characters, excluded_spans)
    marginals = model.marginals(graph)
    predictions = []
    for label, kind in islice(enumerate(LABELS), 1, None):
        is_tagged = marginals[label] >= min_confidence
        sources, targets = graph.chain[:, is_tagged[graph.chain].all(axis=0)]
        first_tokens, last_tokens = (
            np.setdiff1d(np.flatnonzero(is_tagged), linked)
            for linked in (targets, sources)
        )
        text_indices = characters.text_of(starts[first_tokens])
        offsets = (
            np.array([starts[first_tokens], ends[last_tokens]])
            - characters.bounds[text_indices]
        )
        spans = zip(text_indices.tolist(), *offsets.tolist())
        spans = _expand_secret_spans(texts, spans) if kind == "secret" else spans
        predictions += [
            (text_index, (kind, start, end)) for text_index, start, end in spans
        ]
    return predictions


def _expand_secret_spans(
    texts: Sequence[str], spans: Iterable[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    """Expand sorted (text index, start, end) spans to whole credentials, merging adjacent or overlapping spans."""
    expanded = []
    for text_index, start, end in spans:
        prev_end = expanded[-1][2] if expanded and expanded[-1][0] == text_index else -1
        if start > prev_end:
            start = _SECRET_HEAD.match(texts[text_index], prev_end + 1, start).start()
        else:
            start = expanded.pop()[1]
        expanded.append(
            (
                text_index,
                start,
                (
                    prev_end
                    if end <= prev_end
                    else _SECRET_TAIL.match(texts[text_index], end).end()
                ),
            )
        )
    return expanded


def _build_graph(
    characters: CodePoints, excluded_spans: Sequence[list[Span]]
) -> tuple[Graph, np.ndarray, np.ndarray]:
    """Build the CRF graph for a batch of texts and return it with each node's start and end offsets.

    Every token outside `excluded_spans` is a node.
    """
    char_classes = characters.map(_classify_character, np.uint8)
    for offset, spans in zip(characters.bounds, excluded_spans):
        for _, start, end in spans:
            char_classes[offset + start : offset + end] = 0
    start, end = _find_token_spans(char_classes)
    folded = characters.folded()
    text_indices = characters.text_of(start)
    shape = (
        np.bitwise_or.reduceat(char_classes, start) & ~np.uint8(_MARK)
        | char_classes[start].astype(np.uint16) << 8
    )
    token_indices = np.arange(len(start))
    bounds = np.searchsorted(start, characters.bounds)
    num_preceding = token_indices - bounds[text_indices]
    num_remaining = bounds[text_indices + 1] - token_indices

    def get_neighbour(
        values: np.ndarray, step: int, default: np.ndarray | int = 0
    ) -> np.ndarray:
        return np.where(
            num_preceding >= -step if step < 0 else num_remaining > step,
            np.roll(values, -step),
            default,
        )

    is_plural = (folded[end - 1] == ord("s")) & (end - start > 3)
    spans = [
        (start, end),
        (get_neighbour(end, -1, characters.bounds[text_indices]), start),
        (end, get_neighbour(start, 1, characters.bounds[text_indices + 1])),
        (start, np.minimum(start + 4, end)),
        (start, end - is_plural),
    ]
    word, left_sep, right_sep, prefix, stem = hash_spans(
        folded, *np.stack(spans, axis=1)
    )
    prev3_word, prev2_word, prev_word, next_word = (
        get_neighbour(word, step) for step in (-3, -2, -1, 1)
    )

    # Don't link consecutive repeats of a word: the resulting short cycles would let it reinforce its own label.
    is_unspaced = char_classes[start] == _UNSPACED
    is_non_repeat = (prev_word != word) | is_unspaced & (prev2_word != word)
    gap = start[1:] - end[:-1]
    is_chained = (
        (gap == 0) | np.isin(characters.points[end[:-1]], list(b" -'")) & (gap == 1)
    ) & is_non_repeat[1:]
    chain_edges = np.flatnonzero(is_chained) + np.array([[0], [1]])
    mention_keys = _combine_hashes(0, stem, text_indices)
    is_lowercase = shape == (_LOWER | _LOWER << 8)
    skip_edges, cross_case_edges = _build_mention_edges(
        mention_keys, is_non_repeat & ~is_unspaced, is_lowercase
    )
    # A single character is weak evidence, so link mentions in unspaced scripts by matching character bigrams.
    bigram_starts = np.flatnonzero(
        is_unspaced[:-1] & is_unspaced[1:] & (gap == 0) & is_non_repeat[1:]
    )
    bigram_edges = _build_skip_edges(
        _combine_hashes(0, mention_keys[bigram_starts], next_word[bigram_starts]),
        bigram_starts,
    )[0]
    skip_edges = np.hstack(
        [skip_edges, np.unique(np.hstack([bigram_edges, bigram_edges + 1]), axis=1)]
    )
    edge_role = np.zeros(len(start), np.uint8)
    (
        edge_role[skip_edges[1]],
        edge_role[cross_case_edges[0]],
        edge_role[cross_case_edges[1]],
    ) = (1, 2, 3)

    length_bin = np.searchsorted(_LENGTH_BIN_EDGES, end - start, side="right")
    prev_shape = get_neighbour(shape, -1)
    feature_templates = [
        (shape,),
        (shape, edge_role),
        (shape, length_bin),
        (word,),
        (prefix, length_bin),
        (prev_word,),
        (prev_word, left_sep, shape),
        (prev2_word, prev_word),
        (prev2_word, prev_shape, left_sep, shape),
        (prev2_word, left_sep, right_sep),
        (prev3_word, prev2_word, left_sep, shape == prev_shape),
        (next_word, right_sep),
        (shape, left_sep),
        (shape, right_sep),
        (shape, prev_shape, get_neighbour(shape, 1)),
        (prev_word == word, next_word == word),
    ]
    features = np.array(
        [
            _combine_hashes(index, *parts)
            for index, parts in enumerate(feature_templates)
        ]
    )
    return (
        Graph(text_indices, features, chain_edges, skip_edges, cross_case_edges),
        start,
        end,
    )


def _find_token_spans(char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets. A token is a word, or a single character of an unspaced script."""
    starts, ends = find_runs((char_classes != 0) & (char_classes != _UNSPACED))
    unspaced_starts = np.flatnonzero(char_classes == _UNSPACED)
    insert_indices = np.searchsorted(starts, unspaced_starts)
    return np.insert(starts, insert_indices, unspaced_starts), np.insert(
        ends, insert_indices, unspaced_starts + 1
    )


def _build_mention_edges(
    keys: np.ndarray, is_eligible: np.ndarray, is_lowercase: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the skip edges and cross-case edges between mentions with the same key.

    Skip edges link a key's lowercase and non-lowercase mentions separately. One cross-case edge then leads from the
    non-lowercase group to the lowercase one. A single edge lets a name label propagate to lowercase mentions, while
    preventing repeated uses of "brown" from outweighing the evidence for "Mr. Brown".
    """
    case_groups = np.flatnonzero(is_eligible & ~is_lowercase), np.flatnonzero(
        is_eligible & is_lowercase
    )
    edges, first_nodes = zip(
        *(_build_skip_edges(keys[nodes], nodes) for nodes in case_groups)
    )
    _, *shared_indices = np.intersect1d(
        *(keys[nodes] for nodes in first_nodes), assume_unique=True, return_indices=True
    )
    return np.hstack(edges), np.array(
        [nodes[indices] for nodes, indices in zip(first_nodes, shared_indices)]
    )


def _build_skip_edges(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link the first node of each key to every later one, and return the edges and the first nodes.

    This star topology connects any two mentions within two hops without an edge for every pair.
    """
    group_ids = pd.factorize(keys)[0]
    is_first = np.diff(np.maximum.accumulate(group_ids), prepend=-1) > 0
    first_nodes = nodes[is_first]
    return np.array([first_nodes[group_ids[~is_first]], nodes[~is_first]]), first_nodes


def _combine_hashes(seed: int, *parts: np.ndarray) -> np.ndarray:
    combined = np.full(len(parts[0]), seed + 1, np.uint64)
    for part in parts:
        combined = mix_hashes(combined) + part.astype(np.uint64)
    return combined


def _classify_character(character: str) -> int:
    if character == "_":
        return _UNDERSCORE
    if character.isdecimal():
        return _DIGIT
    category = unicodedata.category(character)
    if category[0] not in "LM":
        return 0
    if _UNSPACED_LETTER.match(character):
        return _UNSPACED
    if category[0] == "M":
        return _MARK
    if category == "Lo":
        return _UNCASED
    return _UPPER if character.isupper() else _LOWER
