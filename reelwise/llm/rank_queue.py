"""Byte-pair merging driven by a hierarchical-bitmap queue of merge ranks."""

from collections.abc import Sequence

import numpy as np

from reelwise.llm.words import lengths_to_offsets


class RankQueue:
    """A bucket priority queue of positions, with a tree of 64-bit bitmaps marking the non-empty ranks.

    Finding the lowest non-empty rank takes one find-first-set per level, regardless of the queue's size.
    """

    def __init__(self, n_ranks: int):
        self.n_ranks = n_ranks
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * -(-n_ranks // 64)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * -(-len(self.levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position by its rank. Ranks of `n_ranks` or more mean no merge and are skipped."""
        order = np.flatnonzero(ranks < self.n_ranks)
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.buckets:
                self.buckets[rank], index = [], rank
                for level in self.levels:
                    level[index >> 6] |= 1 << (index & 63)
                    index >>= 6
            self.buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        index = rank
        for level in self.levels:
            level[index >> 6] ^= 1 << (index & 63)
            index >>= 6
            if level[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))


class PairMerger:
    """Merges adjacent tokens, lowest rank first and then leftmost first, until no pair forms a vocabulary token."""

    def __init__(self, tokens: Sequence[bytes]):
        token_ids = {token: rank for rank, token in enumerate(tokens)}
        self.none = len(tokens)
        self.byte_ids = np.array(
            [token_ids[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (token_ids[token[:split]] << 32 | token_ids[token[split:]], rank)
            for token, rank in token_ids.items()
            for split in range(1, len(token))
            if token[:split] in token_ids and token[split:] in token_ids
        )
        self.pairs = np.array([*(pair for pair, _ in merges), np.iinfo(np.int64).max])
        self.ranks = np.array([*(rank for _, rank in merges), self.none], np.int32)

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens given as flat bytes, returning the token ids and each pre-token's offset into them.

        All pre-tokens share one queue and one doubly linked list, in which sentinels separate them.
        A whole bucket is merged at a time, so the number of steps is bounded by the vocabulary, and one
        pre-token of a million bytes costs no more than many short ones.
        """
        token_ids = np.insert(self.byte_ids[data], offsets, self.none)
        positions = np.arange(len(token_ids), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_rank = self._rank_of(token_ids, np.roll(token_ids, -1))
        queue = RankQueue(self.none)
        queue.push(pair_rank, positions)
        while queue:
            rank, pending = queue.pop()
            # An entry is stale if either of its tokens has been merged since it was enqueued.
            pending = pending[pair_rank[pending] == rank]
            if not len(pending):
                continue
            pending.sort()
            left = _drop_overlapping_pairs(pending, next_pos)
            right, previous = next_pos[left], prev_pos[left]
            following = next_pos[right]
            previous_token = token_ids[previous]
            adjacent = np.flatnonzero(previous[1:] == right[:-1])
            previous[adjacent + 1], previous_token[adjacent + 1] = left[adjacent], rank
            prev_rank = self._rank_of(previous_token, rank)
            next_rank = self._rank_of(rank, token_ids[following])

            # A new pair with a lower rank must be merged first, so re-enqueue the rest of this bucket.
            preempting = np.flatnonzero(np.minimum(prev_rank, next_rank) < rank)
            if len(preempting):
                prefix = slice(preempting[0] + 1)
                left = left[prefix]
                right = right[prefix]
                previous = previous[prefix]
                following = following[prefix]
                prev_rank = prev_rank[prefix]
                next_rank = next_rank[prefix]
                queue.push(pair_rank[pending], pending)

            token_ids[left], token_ids[right], pair_rank[right] = (
                rank,
                self.none,
                self.none,
            )
            next_pos[left], prev_pos[following] = following, left
            pair_rank[left] = next_rank
            pair_rank[previous] = prev_rank
            queue.push(
                np.concatenate([next_rank, prev_rank]), np.concatenate([left, previous])
            )
        is_token = token_ids != self.none
        return (
            token_ids[is_token],
            lengths_to_offsets(is_token)[offsets + np.arange(len(offsets))],
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], self.none)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each chain of overlapping pairs such as 'aaaa'."""
    overlaps = positions[1:] == next_pos[positions[:-1]]
    if not overlaps.any():
        return positions
    index = np.arange(len(positions))
    chain_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return positions[(index - chain_start) % 2 == 0]
