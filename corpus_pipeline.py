"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is materialized
to shared storage, so losing an executor requires recomputing at most part of one stage.

    spark-submit corpus_pipeline.py --tables hdfs:///corpus --output hdfs:///sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, jaccard_join, language_id, packing, pii
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.queries import SEQUENCE_CAPACITY, token_pieces
from tallyhouse.session import build_session
from tallyhouse.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus labels and drop documents that match no known language."""
    return language_id.keep_known_languages(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(width=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `data_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII (addresses, numbers, names and credentials) with placeholders. No documents are dropped."""
    return pii.redact_personal_data(docs, pii.fit_tagger_on_synthetic_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence."""
    return packing.pack(token_pieces(docs), SEQUENCE_CAPACITY)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table in `data_dir`.

    The first stage drops texts that are null, empty or have no letters, and the second drops duplicate rows. Other
    nulls and extra columns pass through until packing, which keeps only `doc_id`. Empty input gives an empty result.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True)
    options = parser.parse_args(arguments)
    packing.assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
