"""DivideSkip T-occurrence search over one bounded partition of shingle sets. See Li, Lu and Lu, "Efficient Merging
and Filtering Algorithms for Approximate String Searches" (2008).
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a binary search probe relative to a heap operation. Determines how many posting lists are treated as long.
PROBE_COST = 0.0085


def divide_skip(
    posting_lists: Sequence[Sequence[int]],
    min_count: int,
    next_candidate: Callable[[int], int] = int,
) -> Iterator[tuple[int, int]]:
    """Yield (record, count) in order for each record in at least `min_count` of the ascending posting lists.

    Short lists are merged, and long lists are only probed for the records the merge finds. `next_candidate` returns
    the first candidate record at or after its argument; all other records are skipped.
    """
    if len(posting_lists) < min_count:
        return
    posting_lists = sorted(posting_lists, key=len)
    long_count = min(
        min_count - 1,
        int(min_count / (PROBE_COST * math.log2(len(posting_lists[-1]) + 1) + 1)),
    )
    short_lists = posting_lists[: len(posting_lists) - long_count]
    long_lists = posting_lists[len(posting_lists) - long_count :]
    for record, count in _merge_skip(
        short_lists, min_count - long_count, next_candidate
    ):
        count += long_count
        for postings in long_lists:
            position = bisect_left(postings, record)
            if position == len(postings) or postings[position] != record:
                count -= 1
                if count < min_count:
                    break
        else:
            yield record, count


def _merge_skip(
    posting_lists: Sequence[Sequence[int]],
    min_count: int,
    next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    heap = [
        (postings[0], list_index)
        for list_index, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    while len(heap) >= min_count:
        record = heap[0][0]
        target = next_candidate(record)
        popped = []
        if target == record:
            while heap and heap[0][0] == record:
                popped.append(heappop(heap)[1])
            if len(popped) >= min_count:
                yield record, len(popped)
                target = next_candidate(record + 1)
            else:
                # No record below the `min_count`-th smallest list head can reach `min_count` occurrences.
                popped += [heappop(heap)[1] for _ in range(min_count - 1 - len(popped))]
                target = heap[0][0]
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        for list_index in popped:
            position = bisect_left(posting_lists[list_index], target)
            if position < len(posting_lists[list_index]):
                heappush(heap, (posting_lists[list_index][position], list_index))


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    probes: np.ndarray,
    indexed: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield (probe, match, overlap) for each probe and earlier indexed set with Jaccard similarity >= `threshold`.

    `sets` must be sorted by ascending size, and `probes` and `indexed` are ascending indices into it. With
    `spanning`, pairs already in the same connected component are skipped, so a cluster of near-duplicates costs
    about one search step per set instead of one per pair.
    """
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    get_candidates = _build_candidate_filter(sets, sizes, indexed, threshold)
    component_ids = np.arange(len(sets))
    get_posting_lists = None
    for probe in probes.tolist():
        candidates = get_candidates(probe)
        if not len(candidates):
            continue

        def next_candidate(record: int) -> int:
            position = candidates.searchsorted(record)
            return (
                int(candidates[position]) if position < len(candidates) else len(sets)
            )

        def min_overlap(match: int) -> int:
            return math.ceil(
                threshold / (1 + threshold) * int(sizes[probe] + sizes[match])
            )

        get_posting_lists = get_posting_lists or _build_inverted_index(
            [sets[position] for position in indexed], indexed
        )
        for match, overlap in divide_skip(
            get_posting_lists(sets[probe]), min_overlap(candidates[0]), next_candidate
        ):
            if overlap >= min_overlap(match):
                yield probe, match, overlap
                if spanning:
                    component_ids[component_ids == component_ids[probe]] = (
                        component_ids[match]
                    )
                    candidates = candidates[
                        component_ids[candidates] != component_ids[probe]
                    ]


def _build_candidate_filter(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    indexed: np.ndarray,
    threshold: Fraction,
) -> Callable[[int], np.ndarray]:
    """Return a function that maps a probe to the earlier indexed sets that pass the length and bitmap filters.

    The symmetric difference of two sets is at least as large as both their size difference and the Hamming distance
    between their parity bitmaps (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """
    num_words = int(np.median(np.append(sizes, 0))) // 32 + 4
    bit_indices = np.concatenate([np.zeros(0, np.int64), *sets]) % (64 * num_words)
    bitmaps = np.zeros(len(sets) * num_words, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(np.arange(len(sets)) * num_words, sizes) + (bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    bitmaps = bitmaps.view(np.uint64).reshape(-1, num_words)
    diff_factor = threshold.denominator + threshold.numerator
    size_factor = threshold.denominator - threshold.numerator

    def get_candidates(probe: int) -> np.ndarray:
        earlier = indexed[: indexed.searchsorted(probe)]
        hamming_distances = np.bitwise_count(
            bitmaps.take(earlier, axis=0) ^ bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        diff_lower_bound = np.maximum(hamming_distances, sizes[probe] - sizes[earlier])
        return earlier[
            diff_lower_bound * diff_factor
            <= (sizes[probe] + sizes[earlier]) * size_factor
        ]

    return get_candidates


def _build_inverted_index(
    sets: Sequence[np.ndarray], record_ids: np.ndarray
) -> Callable[[np.ndarray], list[memoryview]]:
    """Return a function that looks up the posting lists of query shingles, skipping those not in `sets`."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    postings = memoryview(
        np.repeat(record_ids, [len(shingle_set) for shingle_set in sets])[order]
    )
    keys, starts, lengths = np.unique(
        shingles[order], return_index=True, return_counts=True
    )

    def get_posting_lists(query: np.ndarray) -> list[memoryview]:
        positions = np.minimum(np.searchsorted(keys, query), len(keys) - 1)
        hits = positions[keys[positions] == query]
        return [
            postings[start : start + size]
            for start, size in zip(starts[hits].tolist(), lengths[hits].tolist())
        ]

    return get_posting_lists
