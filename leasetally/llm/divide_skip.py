"""T-occurrence search within a single shard, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

# The paper's coefficient for the cost of a binary search probe relative to a merge step.
PROBE_COST = 0.0085
# Number of consecutive set ids merged per step, which reduces heap operations for large near-duplicate groups.
STRIDE = 256


class InvertedIndex:
    """Maps each element to a sorted posting list of the sets containing it. A set's id is its position in the input."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._set_count = len(sets)
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        # Store all posting lists contiguously in one sorted array, so one vectorised call can search many of them.
        self._postings = np.sort(list_ids * len(sets) + set_ids)
        self._members = self._postings % len(sets)

    def search(
        self, query: np.ndarray, min_overlap: int, first: int, last: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets in [`first`, `last`) sharing at least `min_overlap` elements with `query`.

        The longest posting lists are excluded from the merge. A match must get the remaining overlap from the short
        lists, so only the candidates that do are probed in the long lists.
        """
        list_ids = np.searchsorted(self._elements, query).clip(
            max=len(self._elements) - 1
        )
        base_keys = list_ids[self._elements[list_ids] == query] * self._set_count
        starts, ends = np.searchsorted(
            self._postings, [base_keys + first, base_keys + last]
        )
        lengths = ends - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return lengths[:0], lengths[:0]
        long_count = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        long_lists, short_lists = np.split(longest_first, [long_count])

        candidates, counts = self._merge_skip(
            starts[short_lists].tolist(),
            ends[short_lists].tolist(),
            min_overlap - long_count,
        )
        probes = np.sort(base_keys[long_lists])[:, None] + candidates
        counts += (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        ).sum(axis=0)
        return candidates[counts >= min_overlap], counts[counts >= min_overlap]

    def _merge_skip(
        self, starts: list[int], ends: list[int], min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Heap-merge posting lists and return the set ids found in at least `min_count` of them, with their counts."""
        set_ids = memoryview(self._members)
        heap = [(set_ids[start], start, end) for start, end in zip(starts, ends)]
        heapq.heapify(heap)
        merged = [self._members[:0]]
        while len(heap) >= min_count:
            popped = [heapq.heappop(heap) for _ in range(min_count)]
            # Ids below the last popped head occur in too few lists to qualify, so every list can skip to it.
            pivot = popped[-1][0]
            while heap and heap[0][0] < pivot + STRIDE:
                popped.append(heapq.heappop(heap))
            for _, start, end in popped:
                start = bisect_left(set_ids, pivot, start, end)
                stop = bisect_left(set_ids, pivot + STRIDE, start, end)
                merged.append(self._members[start:stop])
                if stop < end:
                    heapq.heappush(heap, (set_ids[stop], stop, end))
        counts = np.bincount(np.concatenate(merged))
        candidates = np.flatnonzero(counts >= min_count)
        return candidates, counts[candidates]
