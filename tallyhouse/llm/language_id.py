"""Language identification with string kernels.

Uses the blended-spectrum presence kernel: the number of distinct character n-grams, up to a maximum length, that
two passages share, normalised to 1 for identical passages. A one-vs-rest kernel ridge regression is fitted for
each language. The Nystrom approximation restricts these to combinations of a few landmark passages, and since
the kernel is a dot product of presence vectors, the landmarks reduce to a single weight matrix. Scoring then
multiplies a batch's presence matrix by that weight matrix.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import add_computed_columns, sample_excerpt, sample_per_class
from tallyhouse.llm.text import CodePoints, decode_strings

UNDETERMINED = "und"

# Rows per matrix product: small enough to fit in the CPU cache, unless the other matrix is larger anyway.
_MIN_BATCH, _MAX_BATCH = 8, 128


@dataclass(frozen=True)
class SpectrumKernel:
    """A kernel over n-grams of 1 to `longest` characters, hashed to 2 ** `bits` features.

    Presence features saturate in long texts, where a foreign quotation would weigh as much as all the rest, so texts
    are split into evenly sized passages of up to `passage` characters. Case is ignored, and each run of characters
    other than letters and marks is collapsed to one space.
    """

    longest: int = 4
    bits: int = 15
    passage: int = 2_000

    def passages(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalised code points, the passage boundaries, and the index of each passage's source text."""
        code_points = CodePoints(texts)
        letters = code_points.map(_letter_or_zero, np.uint32)
        keep_mask = letters != 0
        keep_mask[1:] |= keep_mask[:-1].copy()
        lengths = np.add.reduceat(keep_mask, code_points.bounds[:-1], dtype=np.int64)
        passage_counts = -(-lengths // self.passage)
        text_idx = np.repeat(np.arange(len(texts)), passage_counts)
        passage_idx = (
            np.arange(len(text_idx))
            - (np.cumsum(passage_counts) - passage_counts)[text_idx]
        )
        starts = (np.cumsum(lengths) - lengths)[text_idx] + passage_idx * lengths[
            text_idx
        ] // passage_counts[text_idx]
        return letters[keep_mask], np.append(starts, lengths.sum()), text_idx

    def presence(
        self, letters: np.ndarray, bounds: np.ndarray, batch_size: int = _MIN_BATCH
    ) -> Iterator[np.ndarray]:
        """Yield the passages' binary presence vectors, `batch_size` rows at a time."""
        for start in range(0, len(bounds) - 1, batch_size):
            batch_bounds = bounds[start : start + batch_size + 1]
            sizes = np.diff(batch_bounds)
            # Pad each passage with a leading space. N-grams never cross into the previous passage.
            padded = np.insert(
                letters[batch_bounds[0] : batch_bounds[-1]],
                batch_bounds[:-1] - batch_bounds[0],
                0,
            )
            passage_starts = np.cumsum(sizes + 1) - sizes - 1
            row_offsets = np.repeat(np.arange(len(sizes)) << self.bits, sizes + 1)
            flat_matrix = np.zeros((len(sizes) << self.bits) + 1, np.float32)
            ngram_hashes = np.ones(len(padded) + 1, np.uint32)
            for offset in range(min(self.longest, len(padded))):
                ngram_hashes = (ngram_hashes[:-1] + padded[offset:]) * np.uint32(
                    0x9E3779B1
                )
                indices = row_offsets[offset:] + (ngram_hashes >> (32 - self.bits))
                cross_boundary = (
                    passage_starts[1:, None] - np.arange(1, offset + 1)
                ).ravel()
                indices[
                    cross_boundary[
                        (cross_boundary >= 0) & (cross_boundary < len(indices))
                    ]
                ] = -1
                flat_matrix[indices] = 1
            yield flat_matrix[:-1].reshape(len(sizes), -1)

    def project(
        self, letters: np.ndarray, bounds: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Multiply unit-norm presence vectors by `matrix`, giving kernel values if its columns are such vectors too."""
        ones = np.ones(1 << self.bits, np.float32)
        batches = self.presence(
            letters, bounds, min(max(matrix.shape[1], _MIN_BATCH), _MAX_BATCH)
        )
        products = [
            batch @ matrix / np.sqrt(batch @ ones)[:, None] for batch in batches
        ]
        return np.concatenate([np.zeros((0, matrix.shape[1])), *products])


@dataclass(frozen=True)
class LanguageModel:
    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 600,
    landmark_count: int = 384,
    ridge_penalty: float = 0.05,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Training uses a bounded sample: one passage from each of at most `texts_per_language` distinct texts per language.
    Passages start at any offset and vary in length from a few words up, so that short texts are scored fairly. The
    `landmark_count` landmarks are split evenly across languages; aim for a few dozen each. With no training examples,
    the model has no languages.
    """
    length = F.ceil(kernel.passage / F.pow(2, F.pmod(F.hash("text"), 7)))
    excerpts_df = labelled_df.select(
        F.col("lang").cast("string"),
        sample_excerpt(F.col("text"), length).alias("text"),
    )
    samples = sample_per_class(
        excerpts_df.filter(F.col("text").rlike(r"\p{L}")),
        "lang",
        "text",
        texts_per_language,
    )
    if not samples:
        return LanguageModel(kernel, (), np.zeros((1 << kernel.bits, 0), np.float32))

    landmark_texts = [
        text
        for texts in samples.values()
        for text in texts[: max(landmark_count // len(samples), 1)]
    ]
    landmarks = np.concatenate(
        list(kernel.presence(*kernel.passages(landmark_texts)[:2]))
    )
    landmarks /= np.sqrt(landmarks.sum(axis=1, keepdims=True))
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmarks @ landmarks.T).astype(np.float64)
    )
    is_significant = eigenvalues > 1e-4
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])

    gram = ridge_penalty * np.eye(whitening.shape[1])
    feature_sums = []
    for texts in samples.values():
        features = kernel.project(*kernel.passages(texts)[:2], landmarks.T) @ whitening
        class_weight = max(map(len, samples.values())) / len(texts)
        gram += class_weight * features.T @ features
        feature_sums.append(class_weight * features.sum(axis=0))
    dual_coef = whitening @ np.linalg.solve(gram, np.transpose(feature_sums))
    return LanguageModel(
        kernel, tuple(samples), landmarks.T @ dual_coef.astype(np.float32)
    )


def identify_language(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, replacing columns of those names. Every row is kept.

    The score is the predicted language's regression output, averaged over passages weighted by length. It is low for
    mixed-language text and unseen languages. Ties go to the language that sorts first. The result is `und` with
    score 0 if the text is null or has no letters, or if the model has no languages.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(text_batch: pa.Array) -> dict:
        texts = decode_strings(text_batch)
        letters, bounds, text_idx = model.kernel.passages(texts)
        passage_weights = (
            np.diff(bounds) / np.bincount(text_idx, np.diff(bounds))[text_idx]
        )
        scores = np.zeros((len(texts), len(labels)))
        np.add.at(
            scores[:, :-1],
            text_idx,
            model.kernel.project(letters, bounds, model.weights)
            * passage_weights[:, None],
        )
        scores[:, -1] = -np.inf
        label_idx = np.where(
            [any(map(str.isalpha, text)) for text in texts],
            scores.round(5).argmax(axis=1),
            -1,
        )
        return {
            "lang_pred": labels[label_idx],
            "score": scores[np.arange(len(texts)), label_idx].clip(0, 1),
        }

    return add_computed_columns(
        documents_df, "text", predict_batch, "lang_pred string, score double"
    )


def keep_known_languages(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Filter to rows in one of the model's languages, keeping all columns and filling null `lang` with the prediction.

    Texts without letters are dropped. If the model has no languages, all other rows are kept.
    """
    scored_df = identify_language(
        documents_df.select("text", F.struct("*").alias("row")), model
    )
    is_known = (F.col("score") > 0) & (F.col("score") >= min_score)
    filtered_df = scored_df.filter(
        is_known if model.languages else F.col("text").rlike(r"\p{L}")
    )
    if model.languages and "lang" in documents_df.columns:
        filtered_df = filtered_df.withColumn(
            "row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
        )
    return filtered_df.select("row.*")


def _letter_or_zero(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )
