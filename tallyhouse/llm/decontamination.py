"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Texts are tokenized into words and numbers, ignoring case and punctuation, in two variants: verbatim, and as a
template in which every number, name and unit is a typed placeholder (a slot). Token windows (n-grams) of both variants
are hash-joined with the benchmark's. Windows with the same document-to-item offset form a match, which counts only
if its slots are consistent: a value repeated in the item is repeated in the document, and distinct names stay
distinct. All spellings of a unit or small number map to one value, and repeated names are matched by their last word.
"""

import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.frames import (
    document_key,
    map_chunks,
    materialize,
    temp_column_name,
)
from tallyhouse.llm.text import (
    CodePoints,
    to_list_array,
    decode_strings,
    hash_spans,
    hash_windows,
    mix_hashes,
    make_span_hasher,
)
from tallyhouse.operators.ranking import first_per_key

WORD, NUMBER, NAME, UNIT = range(4)

# English numerals and units of measure with their alternative spellings, and words that are not treated as names
# even when capitalised at the start of a sentence.
NUMERALS = """0/zero 1/one 2/two 3/three 4/four 5/five 6/six 7/seven 8/eight 9/nine 10/ten 11/eleven 12/twelve/dozen
13/thirteen 14/fourteen 15/fifteen 16/sixteen 17/seventeen 18/eighteen 19/nineteen 20/twenty 30/thirty 40/forty
50/fifty 60/sixty 70/seventy 80/eighty 90/ninety 100/hundred 1000/thousand million billion""".split()
UNITS = """mm/millimeter/millimeters/millimetre/millimetres cm/centimeter/centimeters/centimetre/centimetres
m/meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet yard/yards
mile/miles acre/acres hectare/hectares mg/milligram/milligrams g/gram/grams kg/kilo/kilos/kilogram/kilograms
oz/ounce/ounces lb/lbs/pound/pounds ton/tons/tonne/tonnes ml/milliliter/milliliters/millilitre/millilitres
liter/liters/litre/litres cup/cups pint/pints quart/quarts gallon/gallons second/seconds minute/minutes hour/hours
day/days week/weeks month/months year/years mph kph cent/cents dollar/dollars euro/euros peso/pesos rupee/rupees yen
percent degree/degrees""".split()
SENTENCE_STARTERS = """a an the this that these those each every all some no i you he she it we they his her its our their my your
there what which who when where why how if then so and but or as at by for from in of on to with after before is are
was were do does did can will find solve compute calculate given let suppose""".split()

_LETTER, _CAPITAL, _DIGIT, _SYMBOL = 1, 3, 4, 8
_FILTER_BITS = range(20, 31)
# Number of low bits in a name's hash that depend on the full name. The high bits depend only on its last word.
_WHOLE_NAME_BITS = 32


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent matches must cover at least `tokens` of the item's tokens, or all of a shorter item. Matches consist of
    windows of `window` tokens, or of the whole item if it is shorter. Each window needs `fixed` non-slot tokens and
    is widened until it has them. An item with fewer non-slot tokens, such as a list of numbers or names, therefore
    only matches verbatim, and an item with fewer than `fixed` tokens in total never matches.
    """

    tokens: int = 13
    window: int = 8
    fixed: int = 4


class _TokenizedTexts(NamedTuple):
    """Per-token arrays for a batch of texts: hash used for matching, value hash, token kind and source text index."""

    forms: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    text: np.ndarray


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched `item_ids`, highest item `coverage` (0 to 1), and
    whether any match was `reparameterised`.

    `benchmark` has `item_id` and `text`; items with the same template are reported under their smallest id. Null and
    empty texts never match on either side. Every input row yields an output row, even duplicates and rows with a
    null id. Other columns are ignored.
    """
    matches = (
        _find_benchmark_matches(documents, benchmark, config)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    doc_keys = documents.select("doc_id", document_key().alias("key"))
    return doc_keys.join(
        materialize(matches, "leaks").hint("merge"), "key", "left"
    ).select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("coverage").alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    key_col = temp_column_name()
    contaminated_keys = materialize(
        _find_benchmark_matches(documents, benchmark, config)
        .select(F.col("key").alias(key_col))
        .distinct(),
        "leaks",
    )
    return documents.join(
        contaminated_keys.hint("shuffle_hash"), document_key() == F.col(key_col), "anti"
    )


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per document, item and tokenization variant that meets the overlap threshold."""
    item_windows = materialize(
        _build_benchmark_windows(benchmark, config), "benchmark-windows"
    )
    hits = _build_document_windows(documents, item_windows, config).join(
        item_windows.hint("shuffle_hash"), ["window", "templated"]
    )

    slots = F.filter(
        F.arrays_zip("kinds", "item_values", "values"),
        lambda token: token["kinds"] != WORD,
    )
    group_keys = ["key", "item_id", "template", "item_tokens"]
    matches = hits.groupBy(*group_keys, F.col("place") - F.col("item_place")).agg(
        _collect_array_union(
            F.sequence("item_place", F.col("item_place") + F.size("values") - 1)
        ).alias("covered"),
        _collect_array_union(slots).alias("bindings"),
    )
    bindings = F.col("bindings")
    name_bindings = F.filter(bindings, lambda slot: slot["kinds"] == NAME)
    normalized_bindings = F.transform(
        bindings,
        lambda slot: slot.withField("values", _normalize_slot_value(slot["values"])),
    )
    is_consistent = _all_distinct(
        F.array_distinct(normalized_bindings)["item_values"]
    ) & _all_distinct(name_bindings["values"])
    has_changed_slot = F.exists(
        bindings,
        lambda slot: _normalize_slot_value(slot["item_values"])
        != _normalize_slot_value(slot["values"]),
    )
    overlaps = matches.filter(is_consistent).groupBy(*group_keys)
    overlaps = overlaps.agg(
        F.size(_collect_array_union(F.col("covered"))).alias("covered"),
        F.max(has_changed_slot).alias("reparameterised"),
    )
    meets_threshold = F.col("covered") >= F.least("item_tokens", F.lit(config.tokens))
    return overlaps.filter(meets_threshold).withColumn(
        "coverage", F.col("covered") / F.col("item_tokens")
    )


def _normalize_slot_value(value: Column) -> Column:
    """Keep only the last-word bits of a name's hash, since any preceding capitalised word is parsed as part of it."""
    return F.shiftright(value, _WHOLE_NAME_BITS)


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build windows for both variants. Items with the same token forms and slot pattern share one `template`."""
    lexicon = _Lexicon()

    def extract_windows(chunk: pa.RecordBatch) -> dict:
        rows = []
        for templated, tokens in enumerate(
            _tokenize_variants(decode_strings(chunk["text"]), lexicon)
        ):
            bounds = np.searchsorted(tokens.text, np.arange(len(chunk) + 1))
            for item_id, start, end in zip(
                chunk["item_id"].to_pylist(), bounds, bounds[1:]
            ):
                item = _TokenizedTexts(*(field[start:end] for field in tokens))
                width = min(config.window, max(end - start, config.fixed))
                _, first_indices, inverse = np.unique(
                    item.values, return_index=True, return_inverse=True
                )
                template = (
                    xxh3_64_intdigest(
                        item.forms.tobytes() + first_indices[inverse].tobytes(),
                        templated,
                    )
                    >> 1
                )
                prefix_hashes = hash_windows(item.forms, width).view(np.int64)
                spans = _compute_window_spans(item.kinds, width, config.fixed)
                for (offset, stop), window_hash in zip(
                    spans, hash_spans(item.forms, *spans.T).view(np.int64)
                ):
                    kinds = item.kinds[offset:stop]
                    values = item.values[offset:stop].view(np.int64)
                    window_fields = (
                        bool(templated),
                        window_hash,
                        prefix_hashes[offset],
                        offset,
                        stop - offset,
                        kinds,
                        values,
                    )
                    rows.append((item_id, template, end - start, *window_fields))
        return {name: [row[i] for row in rows] for i, name in enumerate(column_types)}

    column_types = {
        "item_id": "long",
        "template": "long",
        "item_tokens": "int",
        "templated": "boolean",
        "window": "long",
        "opening": "long",
        "item_place": "int",
        "width": "int",
        "kinds": "array<byte>",
        "item_values": "array<long>",
    }
    texts = benchmark.select(F.col("item_id").cast("long"), "text")
    windows = map_chunks(
        texts, extract_windows, ", ".join(map(" ".join, column_types.items()))
    )
    return first_per_key(
        windows,
        ["template", "item_place", "width"],
        [F.asc_nulls_last("item_id"), "item_values"],
    )


def _compute_window_spans(kinds: np.ndarray, width: int, min_words: int) -> np.ndarray:
    """Return (start, end) for each `width`-token window, widened to `min_words` non-slot tokens if the item has them.

    Every combination of left and right extension is generated, since a copied passage may be truncated on either side.
    """
    word_offsets = np.flatnonzero(kinds == WORD).tolist()
    spans = set()
    for start in range(len(kinds) - width + 1):
        end = start + width
        word_start = bisect_left(word_offsets, start)
        word_end = bisect_left(word_offsets, end)
        if word_end - word_start >= min_words:
            spans.add((start, end))
        else:
            start_indices = range(
                max(word_end - min_words, 0),
                min(word_start, len(word_offsets) - min_words) + 1,
            )
            spans.update(
                (
                    min(start, word_offsets[i]),
                    max(end, word_offsets[i + min_words - 1] + 1),
                )
                for i in start_indices
            )
    return np.array(sorted(spans), np.intp).reshape(-1, 2)


def _build_document_windows(
    documents: DataFrame, item_windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the document windows that may occur in `item_windows`.

    A broadcast bitset of benchmark window hashes (at most 128 MB) filters out nearly all other windows before the
    shuffle. It also holds each window's standard-width prefix, so wider windows are hashed only where a prefix matches.
    """
    num_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    hash_bits = next(
        (bits for bits in _FILTER_BITS if 1 << bits >= 1024 * num_windows),
        _FILTER_BITS[-1],
    )
    broadcast_bitset = documents.sparkSession.sparkContext.broadcast(
        _build_bitset(item_windows, hash_bits)
    )
    lexicon = _Lexicon()
    widths = widths or [config.window]

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> (64 - hash_bits)).view(np.int64)
        return (
            broadcast_bitset.value.take(bit_indices >> 6) >> (bit_indices & 63) & 1
        ).astype(bool)

    def extract_candidate_windows(chunk: pa.RecordBatch) -> dict:
        batches = []
        for templated, tokens in enumerate(
            _tokenize_variants(decode_strings(chunk["text"]), lexicon)
        ):
            prefix_widths = {min(width, config.window) for width in widths}
            prefix_offsets = {
                width: np.flatnonzero(might_contain(hash_windows(tokens.forms, width)))
                for width in prefix_widths
            }
            span_hasher = make_span_hasher(tokens.forms)
            for width in widths:
                offsets = prefix_offsets[min(width, config.window)]
                offsets = offsets[offsets + width <= len(tokens.text)]
                window_hashes = span_hasher(offsets, offsets + width)
                is_candidate = might_contain(window_hashes) & (
                    tokens.text[offsets] == tokens.text[offsets + width - 1]
                )
                offsets = offsets[is_candidate]
                window_hashes = window_hashes[is_candidate]
                values = tokens.values[offsets[:, None] + np.arange(width)].view(
                    np.int64
                )
                columns = {
                    "key": chunk["key"].take(tokens.text[offsets]),
                    "templated": np.full(len(offsets), bool(templated)),
                    "window": window_hashes.view(np.int64),
                    "place": offsets
                    - np.searchsorted(tokens.text, tokens.text[offsets]),
                    "values": to_list_array(
                        values.ravel(), np.full(len(offsets), width)
                    ),
                }
                batches.append(pa.record_batch(columns))
        combined = pa.concat_batches(batches)
        return dict(zip(combined.column_names, combined.columns))

    texts = documents.select(document_key().alias("key"), "text")
    return map_chunks(
        texts,
        extract_candidate_windows,
        "key string, templated boolean, window long, place long, values array<long>",
    )


def _build_bitset(item_windows: DataFrame, hash_bits: int) -> np.ndarray:
    """Build a bitset of 64-bit words, setting the bit indexed by the top `hash_bits` of each window and prefix hash."""
    hashes = item_windows.select(F.explode(F.array("window", "opening")).alias("hash"))
    bit_indices = hashes.select(
        F.shiftrightunsigned("hash", 64 - hash_bits).alias("slot")
    )
    words = (
        bit_indices.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(1 << (hash_bits - 6), np.int64)
    bitset[words[0].to_numpy()] = words[1].to_numpy()
    return bitset


def _tokenize_variants(
    texts: Sequence[str], lexicon: "_Lexicon"
) -> Iterator[_TokenizedTexts]:
    """Yield the verbatim tokens, then the templated tokens, with each multi-token name or number merged into a slot."""
    characters, starts, ends, values, classes = _tokenize(texts)
    text_indices = characters.text_of(starts)
    yield _TokenizedTexts(values, values, np.zeros(len(values), np.int8), text_indices)

    kinds = np.select(
        [classes == _DIGIT, classes == _CAPITAL],
        [np.int8(NUMBER), np.int8(NAME)],
        np.int8(WORD),
    )
    values, kinds = lexicon.read(values, kinds)
    merge_candidates = (
        np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD)) + 1
    )
    merge_candidates = merge_candidates[
        starts[merge_candidates] - ends[merge_candidates - 1] == 1
    ]
    separators = characters.points[starts[merge_candidates] - 1]
    should_merge = np.where(
        classes[merge_candidates] == _DIGIT,
        np.isin(separators, list(b".,")),
        np.isin(separators, list(b" -")),
    )
    span_starts = np.delete(np.arange(len(values)), merge_candidates[should_merge])
    kinds, values = kinds[span_starts], _compute_slot_values(
        values, span_starts, kinds[span_starts] == NAME
    )
    placeholders = mix_hashes(np.arange(UNIT + 1, dtype=np.uint64))
    yield _TokenizedTexts(
        np.where(kinds == WORD, values, placeholders[kinds]),
        values,
        kinds,
        text_indices[span_starts],
    )


def _compute_slot_values(
    values: np.ndarray, starts: np.ndarray, is_name: np.ndarray
) -> np.ndarray:
    """Return one hash for each token span, given the span offsets in `starts`."""
    ends = np.append(starts, len(values))[1:]
    slot_values = values[starts]
    multi_token = np.flatnonzero(ends - starts > 1)
    span_hashes = hash_spans(values, starts[multi_token], ends[multi_token])
    last_token_hashes = values[ends[multi_token] - 1]
    slot_values[multi_token] = np.where(
        is_name[multi_token],
        last_token_hashes ^ (span_hashes >> (64 - _WHOLE_NAME_BITS)),
        span_hashes,
    )
    return slot_values


def _tokenize(
    texts: Sequence[str],
) -> tuple[CodePoints, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points and each token's start, end, hash and first-character class."""
    characters = CodePoints(
        [unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts]
    )
    classes = characters.map(_classify_character, np.uint8)
    caseless_classes = classes & ~np.uint8(_CAPITAL - _LETTER)
    boundaries = np.flatnonzero(
        (np.diff(caseless_classes, prepend=np.uint8(0)) != 0)
        | (caseless_classes == _SYMBOL)
    )
    start_indices = np.flatnonzero(caseless_classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    return (
        characters,
        starts,
        ends,
        hash_spans(characters.folded(), starts, ends),
        classes[starts],
    )


def _classify_character(character: str) -> int:
    """Return the character class. Ideographs and kana are written without spaces, so each is its own token."""
    if character.isdecimal():
        return _DIGIT
    if unicodedata.category(character)[0] not in "LM":
        return 0
    if unicodedata.east_asian_width(character) == "W":
        return _SYMBOL
    return _CAPITAL if character.isupper() else _LETTER


class _Lexicon:
    """Lookup table from a known word's hash to its token kind and the hash of its canonical (first) spelling."""

    def __init__(self):
        word_lists = (NUMBER, NUMERALS), (UNIT, UNITS), (WORD, SENTENCE_STARTERS)
        groups = [
            (kind, entry.split("/"))
            for kind, entries in word_lists
            for entry in entries
        ]
        words, canonical, kinds = zip(
            *((word, group[0], kind) for kind, group in groups for word in group)
        )
        hashes = _tokenize(words)[3]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._usual = _tokenize(canonical)[3][order]
        self._kinds = np.array(kinds)[order]
        self._screen = np.zeros(1 << 16, bool)
        self._screen[hashes >> 48] = True

    def read(
        self, hashes: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token values and kinds, substituting the canonical hash and kind for words in the lexicon."""
        candidates = np.flatnonzero(self._screen.take((hashes >> 48).view(np.int64)))
        entries = np.minimum(
            np.searchsorted(self._hashes, hashes[candidates]), len(self._hashes) - 1
        )
        is_match = self._hashes[entries] == hashes[candidates]
        values, kinds = hashes.copy(), kinds.copy()
        values[candidates[is_match]], kinds[candidates[is_match]] = (
            self._usual[entries[is_match]],
            self._kinds[entries[is_match]],
        )
        return values, kinds
