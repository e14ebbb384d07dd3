"""Partition-local steps of the similarity search, for groups that fit in memory.

A *member* is represented by the offset, in the batch's flattened codes, of the last item it shares
with its group. Members of a group are always sorted by ascending set size. A member is *active*
while its group could still contain a better match than those found so far.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# With at most this many active members, scanning a group once per member is cheaper than splitting
# it. Like the other constants, this affects only performance, not results.
FEW_HOPEFUL = 16

# Sets with at least LONG_SET codes are first compared with neighbours in ORDERINGS sort orders.
LONG_SET = 8
ORDERINGS = 3

# Approximate number of members per chunk when searching subgroups. Bounds memory usage per task.
PORTION = 100_000


class _Groups(NamedTuple):
    """Members sorted by group label. The sets in each group share ``depth`` items."""

    members: np.ndarray
    labels: np.ndarray
    depth: int


def best_partners(
    batches: Iterator[pa.RecordBatch], k: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each member's top ``k`` matches within its group, whose sets share ``depth`` items."""
    for batch in _rebatch_by_group(batches):
        sets = _SetBatch(batch)
        search = _TopKSearch(sets, np.array(batch["bar"]), k)
        members = sets.starts + batch["used"].to_numpy() - 1
        search.run(_Groups(members, batch["group"].to_numpy(), depth))
        ids = [
            batch["id"].take(indices) for indices in divmod(search.pairs, len(batch))
        ]
        yield pa.record_batch([*ids, search.scores], ["id", "similar_id", "similarity"])


class _SetBatch:
    """The sets in one batch, indexed by row. Methods are vectorized over arrays of indices."""

    def __init__(self, batch: pa.RecordBatch):
        self.sizes = batch["size"].to_numpy()
        self.lengths = batch["codes"].value_lengths().to_numpy()
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.owners = np.repeat(np.arange(len(batch)), self.lengths)
        self.items = np.unique(batch["codes"].flatten(), return_inverse=True)[1]
        self._holdings = np.sort(self.combined(self.owners, self.items))
        self._signatures = self.signatures(0)

    def signatures(self, seed: int) -> np.ndarray:
        """Return a bitmap signature per set, where each item sets one bit chosen by ``seed``."""
        bits = np.random.default_rng(seed).integers(63, size=len(self.items))
        return np.bitwise_or.reduceat(1 << bits[self.items], self.starts)

    def combined(self, indices: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Encode each (index, item) pair as a unique integer key."""
        return indices * len(self.items) + items

    def items_after(self, members: np.ndarray) -> np.ndarray:
        """Count the remaining items that each member could share."""
        return self.ends[self.owners[members]] - members - 1

    def most_shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a cheap overlap upper bound: each differing signature bit is an unshared item."""
        hamming_distance = np.bitwise_count(
            self._signatures[left] ^ self._signatures[right]
        )
        return (self.lengths[left] + self.lengths[right] - hamming_distance) // 2

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets."""
        pair_indices = np.repeat(np.arange(len(left)), self.lengths[left])
        left_items = self.items[_concat_ranges(self.starts[left], self.lengths[left])]
        probe_keys = self.combined(right[pair_indices], left_items)
        found_keys = self._holdings.take(
            np.searchsorted(self._holdings, probe_keys), mode="clip"
        )
        return np.bincount(pair_indices, found_keys == probe_keys)

    def jaccard(
        self, overlap: np.ndarray, left: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Compute the Jaccard similarity to sets with the given sizes and overlaps."""
        return overlap / (self.sizes[left] + right_size - overlap)


class _TopKSearch:
    """Tracks the best pairs so far and the threshold (``bar``) each set's next match must exceed."""

    def __init__(self, sets: _SetBatch, bar: np.ndarray, k: int):
        self.sets, self.bar, self.k = sets, bar, k
        self.pairs = np.empty(0, int)
        self.scores = np.empty(0)

    def run(self, groups: _Groups) -> None:
        """Find the top ``k`` matches for every member."""
        self._compare_neighbours(groups)
        stack = [groups]
        while stack:
            stack.extend(self._step(stack.pop()))

    def _compare_neighbours(self, groups: _Groups) -> None:
        """Raise long sets' thresholds early to avoid searching every subset of near-duplicates."""
        set_indices = self.sets.owners[groups.members]
        is_long = self.sets.lengths[set_indices] >= LONG_SET
        set_indices = set_indices[is_long]
        labels = groups.labels[is_long]
        num_following = (
            np.searchsorted(labels, labels, side="right")
            - np.arange(len(set_indices))
            - 1
        )
        window_size = np.minimum(num_following, (self.k + 1) // 2)
        left = np.repeat(np.arange(len(set_indices)), window_size)
        right = _concat_ranges(np.arange(len(set_indices)) + 1, window_size)
        for seed in range(ORDERINGS):
            sorted_sets = set_indices[
                np.lexsort((self.sets.signatures(seed)[set_indices], labels))
            ]
            self._compare(
                sorted_sets[np.append(left, right)], sorted_sets[np.append(right, left)]
            )

    def _step(self, groups: _Groups) -> Iterator[_Groups]:
        """Compare members with their group's smallest sets and return the subgroups to search."""
        sets = self.sets
        set_indices = self.sets.owners[groups.members]
        _, starts, group, group_size = np.unique_all(groups.labels)
        max_overlap = groups.depth + sets.items_after(groups.members)
        # A candidate is at least as large as the group's first set and has items it cannot share.
        min_unshared = np.minimum.reduceat(
            sets.sizes[set_indices] - max_overlap, starts
        )
        min_size = np.maximum(
            sets.sizes[set_indices[starts]][group], max_overlap + min_unshared[group]
        )
        upper_bound = sets.jaccard(max_overlap, set_indices, min_size)

        is_active = upper_bound > self.bar[set_indices]
        needs_split = np.bincount(group, is_active) > max(FEW_HOPEFUL, self.k + 1)
        num_candidates = (
            np.where(needs_split, self.k + 1, group_size)[group] * is_active
        )
        self._compare(
            np.repeat(set_indices, num_candidates),
            set_indices[_concat_ranges(starts[group], num_candidates)],
        )

        # Keep a member while it could exceed the threshold of any active member, including itself.
        min_threshold = np.minimum.reduceat(
            np.where(upper_bound > self.bar[set_indices], self.bar[set_indices], 1),
            starts,
        )
        keep = needs_split[group] & (upper_bound > min_threshold[group])
        return self._split(
            groups.members[keep], group[keep], min_threshold, groups.depth + 1
        )

    def _split(
        self,
        members: np.ndarray,
        group: np.ndarray,
        min_threshold: np.ndarray,
        depth: int,
    ) -> Iterator[_Groups]:
        sets = self.sets
        fanout = self.sets.items_after(members)
        members = _concat_ranges(members + 1, fanout)
        group = np.repeat(group, fanout)
        labels = sets.combined(group, sets.items[members])
        upper_bound = (depth + sets.items_after(members)) / sets.sizes[
            sets.owners[members]
        ]
        candidates = np.flatnonzero(upper_bound > min_threshold[group])
        order = candidates[np.argsort(labels[candidates], kind="stable")]
        boundaries = np.searchsorted(labels[order], labels[order[::PORTION]])
        for chunk in filter(len, np.split(order, boundaries)):
            yield _Groups(members[chunk], labels[chunk], depth)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        sets, num_sets = self.sets, len(self.bar)
        upper_bound = sets.jaccard(
            sets.most_shared(left, right), left, sets.sizes[right]
        )
        pairs = np.unique(
            (left * num_sets + right)[(upper_bound > self.bar[left]) & (left != right)]
        )
        left, right = divmod(pairs, num_sets)
        scores = sets.jaccard(sets.shared(left, right), left, sets.sizes[right])
        is_match = scores > self.bar[left]
        self._keep_best(
            np.append(self.pairs, pairs[is_match]),
            np.append(self.scores, scores[is_match]),
        )

    def _keep_best(self, pairs: np.ndarray, scores: np.ndarray) -> None:
        pairs, unique_indices = np.unique(pairs, return_index=True)
        left = pairs // len(self.bar)
        scores = scores[unique_indices]
        order = np.lexsort((-scores, left))
        rank = np.arange(len(left)) - np.searchsorted(left, left) + 1
        top_k = order[rank <= self.k]
        kth_best = order[rank == self.k]
        self.bar[left[kth_best]] = scores[kth_best]
        self.pairs, self.scores = pairs[top_k], scores[top_k]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by group so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        groups = rows["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending
