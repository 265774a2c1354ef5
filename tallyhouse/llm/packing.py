"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, pieces, and attention cost, which under a per-document attention mask is
the sum of the pieces' squared lengths. Pieces are placed in descending order of length. Each is assigned to the
sequence that has room in all three dimensions and is left with the smallest weighted norm of residual capacity.
"""

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.frames import map_chunks, materialize, temp_column_name
from tallyhouse.llm.text import as_bytes, to_list_array
from tallyhouse.operators.lookup import find_hot_keys

ID_BYTES = 4
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 200
ENCODING_CHUNK_BYTES = 1 << 23


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, pieces and attention cost, and their `weights` in the residual norm.

    The attention limit defaults to the cost of a single full-length piece.
    """

    tokens: int = 2048
    pieces: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if self.vector.min() < 1:
            raise ValueError("Every capacity must be at least 1")

    @property
    def vector(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.pieces,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.vector[2]))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a `tokenizers` file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, piece_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split into pieces of `piece_length`; only the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` as little-endian 32-bit integers. A null or
    empty text yields one piece containing only `eos_id`. Every row is processed, including duplicates and rows with
    a null id. The tokenizer file is read once and broadcast to the executors.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(tokenizer_path).to_str()}
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    bytes_per_piece = piece_length * ID_BYTES

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = broadcast.value["encoder"] = broadcast.value.get(
            "encoder"
        ) or _Encoder(broadcast.value["tokenizer"])
        encoded = [ids + eos_bytes for ids in encoder.encode(chunk["text"])]
        piece_starts = [
            (row, start)
            for row, ids in enumerate(encoded)
            for start in range(0, len(ids), bytes_per_piece)
        ]
        pa.default_memory_pool().release_unused()
        return {
            "doc_id": chunk["doc_id"].take([row for row, _ in piece_starts]),
            "piece": [start // bytes_per_piece for _, start in piece_starts],
            "ids": [
                encoded[row][start : start + bytes_per_piece]
                for row, start in piece_starts
            ],
        }

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_chunks(
        texts,
        tokenize_chunk,
        "doc_id long, piece int, ids binary",
        ENCODING_CHUNK_BYTES,
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * piece_length).alias("start"),
        F.expr(f"length(ids) div {ID_BYTES}").alias("length"),
        "ids",
    )


def pack(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    keys: Sequence[str] = ("doc_id", "piece"),
    pieces_per_shard: int = 8_192,
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence, replacing existing columns of those names.

    Pieces are hash-partitioned by `keys` into shards that are packed independently. Every shard gets the full range
    of lengths, so the overhead is about one sequence per shard. Ties between pieces are broken by `keys`, and ties
    between sequences by creation order. Keys may be null or duplicated. Raises ValueError if a `length` is null,
    below 1 or too long for an empty sequence.
    """
    row_id_col = temp_column_name()
    shard_col = temp_column_name()
    materialized = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    num_pieces, num_valid = materialized.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity.longest_piece))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length between 1 and {capacity.longest_piece}"
        )

    def pack_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in (*keys, row_id_col)),
            ]
        )
        sequence_ids, offsets = pack_best_fit(table["length"].to_numpy(), capacity)
        return pa.table(
            {
                row_id_col: table[row_id_col],
                "sequence_id": sequence_ids + (key[0].as_py() << 32),
                "offset": offsets,
            }
        )

    salt = F.when(
        F.xxhash64(*keys).isin(*find_hot_keys(materialized, keys, [row_id_col])),
        F.col(row_id_col),
    )
    shard_id = F.pmod(
        F.xxhash64(*keys, salt), max(math.ceil(num_pieces / pieces_per_shard), 1)
    ).cast("int")
    # Hash-partitioning the shard ids would assign several shards to some tasks and none to others.
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = materialized.select(
        row_id_col, *keys, "length", shard_id.alias(shard_col)
    ).repartitionById(num_partitions, shard_col)
    assignments = sharded.groupBy(shard_col).applyInArrow(
        pack_shard, f"{row_id_col} long, sequence_id long, offset long"
    )
    return materialized.join(assignments.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids` in order, and its pieces' `doc_ids` and `lengths` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    pieces = F.col("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["length"].alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in the given order and return the sequence id and offset of each."""
    limits = capacity.vector
    scale = np.array(capacity.weights) / limits.astype(np.float64) ** 2
    residual = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(residual[0, :num_sequences] >= length)
        remaining = residual.take(candidates, axis=1) - demand[:, None]
        norms = np.where(
            remaining.min(axis=0) >= 0,
            scale @ np.square(remaining, dtype=np.float64),
            np.inf,
        )
        best_fit = (
            candidates[norms.argmin()] if np.isfinite(norms).any() else num_sequences
        )
        num_sequences = max(num_sequences, best_fit + 1)
        sequence_ids[piece], offsets[piece] = (
            best_fit,
            capacity.tokens - residual[0, best_fit],
        )
        residual[:, best_fit] -= demand
    return sequence_ids, offsets


class _Encoder:
    """Encodes texts as packed token ids. If the tokenizer drops whitespace, each distinct word is encoded only once."""

    _PROBE = " It's 2 b.\tc  (d)\n\r\né\x0b\x0c's e ".encode()
    _SEPARATOR = b"|"

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._word_ids = pa.array([], pa.binary())
        self._separator = self._ids(self._SEPARATOR)
        self._by_word = self._ids(self._PROBE).tobytes() == b"".join(
            map(self._ids, self._PROBE.split())
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text).tobytes() for text in as_bytes(texts)]
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return as_bytes(
            pc.binary_join(to_list_array(ids, word_lists.value_lengths()), b"")
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding any cache misses.

        The cache never evicts: it keeps the first words seen, which tend to be the frequent ones.
        """
        positions = pc.index_in(self._words, distinct_words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_words = distinct_words.take(misses)
        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        new_ids = [self._encode_words(as_bytes(batch)) for batch in batches]
        word_ids = pa.concat_arrays(
            [self._word_ids.filter(positions.is_valid()), *new_ids]
        )
        if len(self._words) < WORD_CACHE_SIZE:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return word_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode words in one call, joined by a separator. Bisect the batch if a word contains the separator."""
        ids = self._ids((b" " + self._SEPARATOR + b" ").join(words))
        separator_indices = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1 and len(words) > 1
            else []
        )
        if len(separator_indices) != len(words) - 1:
            mid = len(words) // 2
            return pa.concat_arrays(
                [self._encode_words(words[:mid]), self._encode_words(words[mid:])]
            )
        ends = np.append(separator_indices, len(ids)) - np.arange(len(words))
        buffers = np.append(0, ID_BYTES * ends).astype(np.int32), np.delete(
            ids, separator_indices
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")
