"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    compression_classifier,
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    license_scan,
    license_templates,
    packing,
    pii,
    quality_rules,
    url_filter,
)
from tallyhouse.sources.tables import read_table

NEAR_DUPLICATE_SIMILARITY = jaccard_join.SimilarityConfig(width=4, threshold=0.85)
SEQUENCE_CAPACITY = packing.SequenceCapacity(tokens=2048, pieces=256)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
GOOD_SCORE_THRESHOLD = 0.7
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and connected component at Jaccard similarity >= 0.85."""
    return jaccard_join.jaccard_components(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, distances to the nearest language, and filter result."""
    documents = read_table(spark, data_dir, "documents")
    results = quality_rules.apply_quality_rules(
        documents, quality_rules.build_language_profiles(documents)
    )
    detail_columns = "nearest_lang", "char_distance", "word_distance"
    return results.select(
        "doc_id", *quality_rules.BASE_COUNTS, "base_failed", "kept", *detail_columns
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return decontamination.detect_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licenses whose notice or text appears in each document."""
    documents = read_table(spark, data_dir, "documents")
    return license_scan.scan_licenses(
        documents, license_templates.load_license_templates(spark)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position and token ID checksum."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.drop("ids"), SEQUENCE_CAPACITY)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern matches as counts by kind and a digest, and all spans as `kind:start:end`."""
    documents = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(
        documents, pii.fit_tagger_on_synthetic_data(documents)
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PII_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*pii.PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. A quarter is `held_out` for evaluation."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = compression_classifier.fit_compression_model(
        documents, labels.filter(~_in_fold(2, of=4))
    )
    return compression_classifier.score_quality(documents, model).select(
        "doc_id",
        _in_fold(2, of=4).eqNullSafe(True).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best matching rule in URL_RULES and its verdict for each page. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third is `held_out` for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(documents.filter(~_in_fold(1, of=3)))
    held_out = _in_fold(1, of=3).eqNullSafe(True).alias("held_out")
    return language_id.identify_language(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def token_pieces(documents: DataFrame) -> DataFrame:
    """Split documents to fit SEQUENCE_CAPACITY using the production tokenizer, adding a CRC-32 of each piece's IDs."""
    tokenizer_path = packing.resolve_tokenizer_path(TOKENIZER_FILE)
    pieces = packing.tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_CAPACITY.longest_piece, EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. A null ID gives null, excluding it from both training and holdout."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
