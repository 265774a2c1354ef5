"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. The difference in compressed size per byte of text is
converted to a probability by Platt scaling, fitted on held-out texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    add_computed_columns,
    aggregate_by_class,
    sample_excerpt,
    sample_per_class,
    materialize,
)
from tallyhouse.llm.text import as_bytes

BAD, GOOD = 0, 1
PRIOR_BYTES = 128


@dataclass(frozen=True)
class CompressionModel:
    """Per-class compression dictionaries and score calibration parameters.

    Texts are compressed in blocks of `block_bytes`, since a longer text effectively becomes its own dictionary.
    Short texts carry little signal, so margins are smoothed with a prior of PRIOR_BYTES bytes at `usual_margin`.
    """

    dictionaries: tuple[bytes, bytes]
    block_bytes: int
    level: int
    slope: float = 0.0
    intercept: float = 0.0
    usual_margin: float = 0.0

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's smoothed margin. Positive values favour the good dictionary; empty texts get 0."""
        bad_sizes, good_sizes = (
            self._compressed_sizes(texts, dictionary)
            for dictionary in self.dictionaries
        )
        raw_sizes = np.array(list(map(len, texts)))
        return (
            bad_sizes - good_sizes + PRIOR_BYTES * self.usual_margin * (raw_sizes > 0)
        ) / (raw_sizes + PRIOR_BYTES)

    def _compressed_sizes(
        self, texts: Sequence[bytes], dictionary: bytes
    ) -> np.ndarray:
        compress = zstandard.ZstdCompressor(
            self.level,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        return np.array(
            [
                sum(
                    len(compress(block))
                    for block in _split_into_blocks(text, self.block_bytes)
                )
                for text in texts
            ]
        )


def fit_compression_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    texts_per_class: int = 2_000,
    excerpt_chars: int = 4_000,
    dictionary_bytes: int = 1 << 16,
    block_bytes: int = 1_024,
    level: int = 3,
) -> CompressionModel:
    """Fit a model on the documents whose `doc_id` has a `label_col` of 0 (bad) or 1 (good) in `labels`.

    The fit uses a bounded sample: an excerpt of up to `excerpt_chars` from at most `texts_per_class` documents per
    class. Two thirds train the dictionaries; the rest calibrate the score, weighted by the true class proportions.
    Null labels and ids with conflicting labels are ignored, and duplicate ids count once. If either class has fewer
    than two texts, every score is the smoothed proportion of good labels, or 0.5 if there are no labels.
    """
    label_value = F.col(label_col).cast("int")
    mean_labels = (
        labels.filter(label_value.isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.avg(label_value).alias("share"))
    )
    consistent_labels = mean_labels.filter(F.col("share").isin(BAD, GOOD)).select(
        "doc_id", F.col("share").cast("int").alias("label")
    )
    matched_labels = materialize(
        consistent_labels.join(documents.select("doc_id"), "doc_id", "semi"), "labels"
    )
    class_counts = {BAD: 0, GOOD: 0} | aggregate_by_class(
        matched_labels, "label", F.count("*")
    )
    sampled_ids = sample_per_class(matched_labels, "label", "doc_id", texts_per_class)
    excerpts = _collect_excerpts(
        documents,
        [doc_id for ids in sampled_ids.values() for doc_id in ids],
        excerpt_chars,
    )
    samples = [
        [excerpts[doc_id] for doc_id in sampled_ids.get(label, [])]
        for label in (BAD, GOOD)
    ]
    if min(map(len, samples)) < 2:
        return CompressionModel(
            (b"", b""),
            block_bytes,
            level,
            0.0,
            np.log((class_counts[GOOD] + 1) / (class_counts[BAD] + 1)),
        )

    # Deduplicate before splitting so training texts do not leak into the calibration set.
    samples = [list(dict.fromkeys(sample)) for sample in samples]
    train_sizes = [2 * len(sample) // 3 for sample in samples]
    dictionaries = (
        _train_dictionary(sample[: size or 1], dictionary_bytes, block_bytes)
        for sample, size in zip(samples, train_sizes)
    )
    model = CompressionModel(tuple(dictionaries), block_bytes, level)
    holdout = [sample[size:] for sample, size in zip(samples, train_sizes)]
    mean_margin = np.average(
        [model.margins(texts).mean() for texts in holdout],
        weights=[class_counts[BAD], class_counts[GOOD]],
    )
    model = replace(model, usual_margin=mean_margin)
    slope, intercept = _fit_platt_scaling(
        *map(model.margins, holdout), class_counts[GOOD] / sum(class_counts.values())
    )
    return replace(model, slope=slope, intercept=intercept)


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Add `score`, the probability that the text is good, and the underlying `margin` to every row.

    Existing columns with those names are overwritten. Null or empty texts are scored with a margin of 0.
    """

    def score_batch(texts: pa.Array) -> dict:
        margins = model.margins(as_bytes(texts))
        return {
            "margin": margins,
            "score": _sigmoid(model.slope * margins + model.intercept),
        }

    return add_computed_columns(
        documents, "text", score_batch, "margin double, score double"
    )


def _collect_excerpts(documents: DataFrame, doc_ids: list, length: int) -> dict:
    excerpt = F.coalesce(sample_excerpt(F.col("text"), F.lit(length)), F.lit("")).cast(
        "binary"
    )
    ids_df = documents.sparkSession.createDataFrame(
        zip(doc_ids), documents.select("doc_id").schema
    )
    return dict(
        documents.join(F.broadcast(ids_df), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max(excerpt))
        .collect()
    )


def _split_into_blocks(text: bytes, max_bytes: int) -> list[bytes]:
    """Split `text` into evenly sized blocks of at most `max_bytes`."""
    num_blocks = -(-len(text) // max_bytes)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _train_dictionary(
    texts: Sequence[bytes], dictionary_bytes: int, block_bytes: int
) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated texts if there is too little data."""
    total_bytes = sum(map(len, texts))
    if total_bytes <= 16 * block_bytes:
        return b"\n".join(texts)
    blocks = [
        block for text in texts for block in _split_into_blocks(text, block_bytes)
    ]
    return zstandard.train_dictionary(
        min(dictionary_bytes, total_bytes // 2), blocks, k=50, d=6
    ).as_bytes()


def _fit_platt_scaling(
    bad_margins: np.ndarray, good_margins: np.ndarray, good_prior: float
) -> np.ndarray:
    """Return the slope and intercept of a logistic fit, using Newton's method and Platt's smoothed targets."""
    margins = np.concatenate([bad_margins, good_margins])
    class_counts = np.array([len(bad_margins), len(good_margins)])
    targets = np.repeat(
        [1 / (len(bad_margins) + 2), (len(good_margins) + 1) / (len(good_margins) + 2)],
        class_counts,
    )
    weights = np.repeat(
        np.array([1 - good_prior, good_prior]) / class_counts, class_counts
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(parameters: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ parameters) - targets * (features @ parameters)
        )

    parameters = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(features @ parameters)
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - scores)))
        while loss(parameters + step) > loss(parameters):
            step /= 2
        parameters += step
    return parameters


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
