"""End-to-end tests for the corpus pipeline."""

from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.packing import resolve_tokenizer_path
from tests.llm.support import create_df, generate_text, with_conflicting_columns

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(20, "item")


def write_data_dir(spark, data_dir, rows):
    with_conflicting_columns(create_df(spark, COLUMNS, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {doc_id: generate_text(100, doc_id) for doc_id in range(20)} | {
        20: generate_text(30_000, 20)
    }
    rows = [
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in clean_docs.items()
    ]
    dirty_docs = {
        30: None,
        31: "",
        32: "12 34 ###",
        33: "совсем другой язык",
        34: clean_docs[1].upper(),
        35: f"{clean_docs[2]} more",
        36: f"{generate_text(50, 36)} {BENCHMARK_ITEM}",
        # The email address is synthetic test data.
        None: f"{generate_text(50, 37)} jo@example.com",
    }
    rows += [
        rows[0],
        *((doc_id, text, None, None, None) for doc_id, text in dirty_docs.items()),
    ]
    pieces = (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows))
        .orderBy("piece")
        .collect()
    )

    tokens_by_doc = {}
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            memoryview(piece.ids).cast("I")
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    expected = clean_docs | {None: f"{generate_text(50, 37)} [EMAIL]"}
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in expected.items()
    }


def test_cli_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [
            "--tables",
            write_data_dir(spark, tmp_path, []),
            "--output",
            f"{tmp_path}/sequences",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert (output_df.columns, output_df.collect()) == (
        ["sequence_id", "ids", "doc_ids", "lengths"],
        [],
    )
