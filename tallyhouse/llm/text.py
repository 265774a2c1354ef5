"""Vectorised text utilities for use inside Spark tasks. Null text is treated as an empty string."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 10

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into row slices of about `chunk_bytes` each. A slice may exceed that by one long text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + CHUNK_BYTES // CHUNK_ROWS
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def as_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8. Invalid bytes, which Spark allows in strings, become the replacement character."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_list_array(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.ListArray:
    """Group consecutive `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        window_hashes *= np.uint64(_HASH_MULTIPLIER)
        window_hashes += hashes[offset : offset + n_windows]
    return mix_hashes(window_hashes)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent polynomial hash of each `values[start:end]`."""
    return make_span_hasher(values)(starts, ends)


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a reusable `hash_spans` for `values`. Each call takes time linear in the number of spans."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_MULTIPLIER, len(values)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64), len(prefix_sums))
    return lambda starts, ends: mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Return base ** 1 through base ** count, modulo 2 ** 64."""
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = low[-1] ** np.arange(count // len(low) + 1, dtype=np.uint64)
    return np.multiply.outer(high, low).ravel()[:count]


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


class CodePoints:
    """The code points of several texts in one array, each text followed by a line feed."""

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(joined, np.uint32).astype(np.intp)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._present = np.flatnonzero(np.bincount(self.points))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `func` over all characters, calling it only once per distinct character."""
        lookup = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup[self._present] = [func(chr(code_point)) for code_point in self._present]
        return lookup.take(self.points)

    def folded(self) -> np.ndarray:
        """Return the case-folded code points."""
        return self.map(
            lambda character: ord(character.upper()[0].lower()[0]), np.uint64
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be in ascending order."""
        return np.repeat(
            np.arange(len(self.bounds) - 1),
            np.diff(np.searchsorted(positions, self.bounds)),
        )
