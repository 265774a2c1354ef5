"""Rule-based quality filtering by text length, repetition and distribution divergence.

Natural text roughly follows its language's distributions of character classes and common words. Both histograms
are compared with each language profile using the Jensen-Shannon distance, which ranges from 0 (identical) to 1
(disjoint).
"""

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import add_computed_columns, aggregate_by_class, map_chunks
from tallyhouse.llm.text import (
    CodePoints,
    as_bytes,
    decode_strings,
    hash_spans,
    hash_windows,
    hash_words,
    find_runs,
)
from tallyhouse.operators.ranking import top_n_per_key

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
REPEAT_WINDOW = 3
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

CHARACTER_CLASSES = (
    LOWER,
    UPPER,
    UNCASED,
    DIGIT,
    SPACE,
    PAUSE,
    PUNCTUATION,
    SYMBOL,
    OTHER,
) = range(9)

# Histogram resolution for the per-text proportion of each character class.
_PROPORTION_BINS = 1_000
# Sentinel `kind` values for total and per-word counts. All other kinds are character classes.
_ALL_WORDS, _ONE_WORD = -1, -2


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A text fails the base rules with fewer than `min_words` words or over `max_repeat_percent` of them repeated.
    It diverges if a distance exceeds its threshold, adjusted for the sampling noise expected at that text length.
    Histograms with fewer than `min_histogram_chars` characters or `min_histogram_words` words are not checked.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    min_histogram_chars: int = 200
    min_histogram_words: int = 40


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character-class and common-word distributions.

    `word_shares` has one entry per hash in `words`, followed by one for all other words.
    """

    language: str
    char_shares: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray


def build_language_profiles(
    documents: DataFrame, common_words: int = 16
) -> list[LanguageProfile]:
    """Build a profile per `lang` from all characters and words in `text`, ignoring rows with no language or text.

    Each character class uses its length-weighted median proportion across texts, which is robust to junk documents.
    """
    languages = list(aggregate_by_class(documents, "lang", F.count("*")))
    if not languages:
        return []

    def count_features(chunk: pa.RecordBatch) -> dict:
        class_counts, word_hashes, text_ids = _extract_text_features(
            decode_strings(chunk["text"])
        )
        language_ids = chunk["language"].to_numpy()
        bins = np.rint(_normalize_counts(class_counts) * _PROPORTION_BINS).astype(
            np.int64
        )
        parts = [
            (language_ids, kind, bins[:, kind], class_counts.sum(axis=1))
            for kind in CHARACTER_CLASSES
        ]
        for language_id in np.unique(language_ids):
            unique_hashes, counts = np.unique(
                word_hashes[language_ids[text_ids] == language_id], return_counts=True
            )
            parts += [
                (language_id, _ALL_WORDS, [0], counts.sum()),
                (language_id, _ONE_WORD, unique_hashes, counts),
            ]
        columns = np.concatenate([np.broadcast_arrays(*part) for part in parts], axis=1)
        return dict(zip(("language", "kind", "item", "count"), columns))

    language_id_col = F.array_position(F.lit(languages), F.col("lang")) - 1
    texts = documents.where(F.col("lang").isNotNull()).select(
        language_id_col.alias("language"), "text"
    )
    partial_counts = map_chunks(
        texts, count_features, "language short, kind byte, item long, count long"
    )
    totals = partial_counts.groupBy("language", "kind", "item").agg(
        F.sum("count").alias("count")
    )
    # The top-N limit applies only to words; every other count gets its own ranking key, so it is always kept.
    keyed_totals = totals.withColumn(
        "contest", F.when(F.col("kind") != _ONE_WORD, F.col("item"))
    )
    top_counts = top_n_per_key(
        keyed_totals,
        ["language", "kind", "contest"],
        [F.desc("count"), "item"],
        common_words,
    )

    profiles = []
    for language_id, rows in (
        top_counts.toArrow().to_pandas().sort_values("item").groupby("language")
    ):
        total, words, *histograms = (
            rows[rows["kind"] == kind]
            for kind in (_ALL_WORDS, _ONE_WORD, *CHARACTER_CLASSES)
        )
        counts = np.append(words["count"], total["count"].sum() - words["count"].sum())
        if len(words):
            medians = [
                np.quantile(
                    hist["item"], 0.5, weights=hist["count"], method="inverted_cdf"
                )
                for hist in histograms
            ]
            profile_fields = (
                _normalize_counts(np.array(medians)),
                words["item"].to_numpy(),
                _normalize_counts(counts),
            )
            profiles.append(
                LanguageProfile(str(languages[language_id]), *profile_fields)
            )
    return profiles


def apply_quality_rules(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and flags to every row, replacing existing columns of the same names:

    - `n_words`: words split on ASCII whitespace; `word_chars`: their code points; `n_symbols`: characters in SYMBOLS;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in 3-grams that occur more than once;
    - `nearest_lang` with its `char_distance` and `word_distance`; ties go to the first profile;
    - `base_failed`, `diverges` (from every profile) and `kept` (neither flag is set).

    Null text is treated as empty: no words, null distances, not kept. Without profiles only the base rules apply.
    """
    vocabulary = pd.Index(
        np.unique(
            np.concatenate(
                [np.zeros(0, np.int64), *(profile.words for profile in profiles)]
            )
        )
    )

    def compute_metrics(texts: pa.Array) -> dict:
        counts = dict(
            zip(BASE_COUNTS, zip(*map(_compute_base_counts, as_bytes(texts))))
        )
        return counts | _compute_divergence(
            decode_strings(texts), profiles, vocabulary, rules
        )

    schema = ", ".join(f"{name} long" for name in BASE_COUNTS)
    schema += ", nearest_lang string, char_distance double, word_distance double, diverges boolean"
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    with_metrics = add_computed_columns(documents, "text", compute_metrics, schema)
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~F.col("diverges")}
    )


def jensen_shannon_distance(
    distributions: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of `distributions` and `reference`."""
    divergence = (
        _entropy((distributions + reference) / 2)
        - (_entropy(distributions) + _entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _compute_base_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngram_hashes = hash_windows(hash_words(words), REPEAT_WINDOW)
    order = ngram_hashes.argsort()
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        np.add.outer(
            order[np.append(duplicate_indices, duplicate_indices + 1)],
            range(REPEAT_WINDOW),
        )
    ] = True
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        np.count_nonzero(is_repeated),
    )


def _compute_divergence(
    texts: Sequence[str],
    profiles: Sequence[LanguageProfile],
    vocabulary: pd.Index,
    rules: QualityRules,
) -> dict:
    class_counts, word_hashes, text_ids = _extract_text_features(texts)
    word_totals = np.bincount(text_ids, minlength=len(texts))
    vocab_ids = vocabulary.get_indexer(word_hashes)
    text_ids = text_ids[vocab_ids >= 0]
    vocab_ids = vocab_ids[vocab_ids >= 0]

    nearest_lang = np.full(len(texts), None)
    best_distances = np.full((2, len(texts)), np.inf)
    diverges = np.full(len(texts), bool(profiles))
    for profile in profiles:
        n_bins = len(profile.word_shares)
        vocab_to_bin = np.full(len(vocabulary), n_bins - 1)
        vocab_to_bin[vocabulary.get_indexer(profile.words)] = np.arange(n_bins - 1)
        counts = np.bincount(
            text_ids * n_bins + vocab_to_bin[vocab_ids], minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)
        counts[:, -1] = np.maximum(word_totals, 1) - counts[:, :-1].sum(axis=1)
        char_result = _compare_distributions(
            class_counts,
            profile.char_shares,
            rules.max_char_distance,
            rules.min_histogram_chars,
        )
        word_result = _compare_distributions(
            counts,
            profile.word_shares,
            rules.max_word_distance,
            rules.min_histogram_words,
        )
        distances, exceeds_threshold = map(np.array, zip(char_result, word_result))
        is_closer = (
            distances.sum(axis=0) < best_distances.sum(axis=0)
        ) & class_counts.any(axis=1)
        nearest_lang[is_closer], best_distances[:, is_closer] = (
            profile.language,
            distances[:, is_closer],
        )
        diverges &= exceeds_threshold.any(axis=0)
    char_result, word_result = (
        pa.array(row, mask=np.isinf(row)) for row in best_distances
    )
    return {
        "nearest_lang": nearest_lang,
        "char_distance": char_result,
        "word_distance": word_result,
        "diverges": diverges,
    }


def _compare_distributions(
    counts: np.ndarray, reference: np.ndarray, threshold: float, min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance from `reference` and whether it exceeds the noise-adjusted threshold.

    A sample of size n drawn from a reference with k bins has an expected divergence of about (k - 1) / (8 n ln 2).
    """
    sample_sizes = counts.sum(axis=1)
    distances = jensen_shannon_distance(_normalize_counts(counts), reference)
    noise = (np.count_nonzero(reference) - 1) / (
        8 * math.log(2) * np.maximum(sample_sizes, 1)
    )
    return distances, (sample_sizes >= min_size) & (distances**2 > threshold**2 + noise)


def _extract_text_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return character-class counts per text, and the case-insensitive hash and text index of each run of letters."""
    code_points = CodePoints(texts)
    classes = code_points.map(_classify_character, np.uint8)
    bounds = code_points.bounds.tolist()
    counts = [
        np.bincount(classes[start : end - 1], minlength=OTHER + 1)
        for start, end in zip(bounds, bounds[1:])
    ]
    starts, ends = find_runs(classes <= UNCASED)
    return (
        np.array(counts),
        hash_spans(code_points.folded(), starts, ends).view(np.int64),
        code_points.text_of(starts),
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in ".,;:":
        return PAUSE
    if character.encode() in SYMBOLS:
        return SYMBOL
    category = unicodedata.category(character)
    category_to_class = {
        "Ll": LOWER,
        "Lu": UPPER,
        "L": UNCASED,
        "M": UNCASED,
        "N": DIGIT,
        "P": PUNCTUATION,
        "S": SYMBOL,
    }
    return category_to_class.get(category, category_to_class.get(category[0], OTHER))
