"""Tests for sequence packing: lossless round trips and capacity limits."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_parquet_records

PIECE_COLUMNS = "doc_id long, piece int, length long"


def encode_text(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def assert_within_capacity(placements, capacity):
    """Assert each sequence is contiguous from offset 0 and within all three limits. Return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert (
            [sum(lengths), len(lengths), sum(np.square(lengths))] <= capacity.vector
        ).all()
    return len(sequences)


@given(st.lists(st.integers(1, 12)), st.integers(1, 6), st.integers(144, 400))
def test_best_fit_minimizes_residual_norm(lengths, max_pieces, max_attention):
    capacity = SequenceCapacity(20, max_pieces, max_attention, weights=(1, 0.5, 2))
    sequence_ids, offsets = pack_best_fit(np.array(lengths, np.int64), capacity)
    assert_within_capacity(zip(sequence_ids, offsets, lengths), capacity)
    remaining = defaultdict(lambda: capacity.vector)
    for assigned_id, length in zip(sequence_ids, lengths):
        residuals = {
            seq_id: (available - [length, 1, length**2]) / capacity.vector
            for seq_id, available in remaining.items()
        }
        norms = {
            seq_id: residual**2 @ capacity.weights
            for seq_id, residual in residuals.items()
            if min(residual) >= 0
        }
        assert (
            norms[assigned_id] == pytest.approx(min(norms.values()))
            if norms
            else assigned_id not in remaining
        )
        remaining[assigned_id] = remaining[assigned_id] - [length, 1, length**2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(1)
    fragments = [
        *"aZ1|'sΣİé\u0301😀\xa0\x1c\x85 \n\t",
        " | ",
        "'ll",
        "<|endoftext|>",
        "word ",
    ]
    texts = [None, "", " ", "|", generate_text(20_000, 1)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(200)
    ]
    capacity = SequenceCapacity(tokens=64, pieces=3, attention=48**2)
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, texts)),
        resolve_tokenizer_path(name),
        capacity.longest_piece,
        0,
    )
    packed_df = pack(pieces_df, capacity, pieces_per_shard=300)
    placements = packed_df.orderBy("doc_id", "piece").collect()
    assert_within_capacity(
        [(row.sequence_id, row.offset, row.length) for row in placements], capacity
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in placements:
        assert row.start == len(tokens_by_doc[row.doc_id]) == 48 * row.piece
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert list(tokens_by_doc.values()) == [
        encode_text(tokenizer, text).tolist() for text in texts
    ]


def test_duplicate_and_null_keys_are_packed_across_shards(spark, like_a_cluster):
    pieces_df = create_df(
        spark, f"{PIECE_COLUMNS}, offset string", [(None, 0, 5, "extra")] * 400
    )
    placements = (
        pack(pieces_df, SequenceCapacity(10), pieces_per_shard=100)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert len(placements) == 400
    assert assert_within_capacity(placements, SequenceCapacity(10)) <= 202
    assert len({row.sequence_id >> 32 for row in placements}) == 4


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack(queries.token_pieces(create_documents_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            create_df(spark, PIECE_COLUMNS, [(1, 0, 11), (2, 0, None), (3, 0, 10)]),
            SequenceCapacity(10),
        )


def test_query_splits_documents_correctly_and_packs_efficiently(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for document in read_parquet_records(sample_dir, "documents"):
        token_ids = encode_text(tokenizer, document["text"])
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (
                    document["doc_id"],
                    piece_index,
                    2048 * piece_index,
                    len(piece),
                    zlib.crc32(piece),
                )
            )
    results = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in results) == sorted(expected)
    sequence_count = assert_within_capacity(
        [(row.sequence_id, row.offset, row.length) for row in results],
        queries.SEQUENCE_CAPACITY,
    )
    assert sequence_count <= math.ceil(
        1.005 * sum(row.length for row in results) / 2048
    )
