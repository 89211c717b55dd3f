"""T-occurrence search over inverted lists with DivideSkip (Li, Lu and Lu 2008)."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a binary search probe relative to a heap operation. Probes are cheap because they are vectorised.
PROBE_COST = 0.001


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> dict[int, int]:
    """Map each value that occurs in at least `threshold` of the ascending lists to the number of lists containing it.

    A min-heap holds the head of each list. When too few heads match, the `threshold` - 1 lists with the smallest
    heads skip ahead to the next head, since no smaller value can reach the threshold.
    """
    n_lists, match_counts = len(posting_lists), {}
    heap = [
        values[0] * n_lists + list_id
        for list_id, values in enumerate(posting_lists)
        if values
    ]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0] // n_lists, []
        upper_bound = (min_value + 1) * n_lists
        while heap and heap[0] < upper_bound:
            popped.append(heappop(heap) % n_lists)
        if len(popped) >= threshold:
            match_counts[min_value], target = len(popped), min_value + 1
        else:
            popped += [
                heappop(heap) % n_lists for _ in range(threshold - 1 - len(popped))
            ]
            target = heap[0] // n_lists
        for list_id in popped:
            values = posting_lists[list_id]
            if values[-1] >= target:
                heappush(heap, values[bisect_left(values, target)] * n_lists + list_id)
    return match_counts


class InvertedIndex:
    """Maps each element to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        self.n_sets = len(sets)
        self.elements, list_ids, self.lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self.postings = np.sort(
            list_ids * self.n_sets
            + np.repeat(np.arange(self.n_sets), list(map(len, sets)))
        )
        self.members = (self.postings % self.n_sets).tolist()

    def search(
        self, query: np.ndarray, threshold: int, allowed_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of the sets that contain at least `threshold` elements of `query`.

        Only the sets in `allowed_ids`, which must be ascending, are considered.
        """
        positions = self.elements.searchsorted(query)
        list_ids = positions[self.elements.take(positions, mode="clip") == query]
        if len(list_ids) < threshold:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[self.lengths[list_ids].argsort()]
        n_long = min(
            threshold - 1,
            int(threshold / (PROBE_COST * math.log2(self.lengths[list_ids[-1]]) + 1)),
        )
        short_keys, long_keys = np.split(
            list_ids * self.n_sets, [len(list_ids) - n_long]
        )

        first_id = allowed_ids[0]
        end_id = allowed_ids[-1] + 1
        bounds = zip(
            *self.postings.searchsorted(
                [short_keys + first_id, short_keys + end_id]
            ).tolist()
        )
        short_lists = [self.members[low:high] for low, high in bounds]
        if len(allowed_ids) < end_id - first_id:
            is_allowed = set(allowed_ids.tolist()).__contains__
            short_lists = [list(filter(is_allowed, set_ids)) for set_ids in short_lists]
        match_counts = merge_skip(short_lists, threshold - n_long)
        candidates, counts = (
            np.fromiter(values, np.int64, len(match_counts))
            for values in (match_counts, match_counts.values())
        )

        probes = np.sort(long_keys)[:, None] + candidates
        counts += (
            self.postings.take(self.postings.searchsorted(probes), mode="clip")
            == probes
        ).sum(axis=0)
        return candidates[counts >= threshold], counts[counts >= threshold]
