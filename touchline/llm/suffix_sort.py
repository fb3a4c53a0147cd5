"""Suffix array construction using merge sort, with suffixes compared by prefix hashes.

A binary search over hashes finds the longest common prefix (LCP) of two suffixes in logarithmic time, and
the next byte determines their order. Each pass is vectorized across many small groups of suffixes.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.anchors import PrefixHashes

_MAX_ATTEMPTS = 8


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (`order`) and each sorted suffix's LCP length in bytes with its predecessor (`common`)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per suffix, shared within a group by those with the same first `prefix_length` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    hash_base: int,
) -> SuffixArray:
    """Sort the suffixes of `data` given by `starts` and `lengths` within each group. `groups` must be sorted.

    The order is verified against the raw bytes. If a hash collision corrupted it, the sort retries with a new base.
    """
    data = np.append(data, np.zeros(lengths.max(initial=0) + 1, np.uint8))
    for _ in range(_MAX_ATTEMPTS):
        order = _mergesort(
            _SuffixComparator(data, PrefixHashes(data, hash_base), starts, lengths),
            groups,
        )
        lcp = _compute_verified_lcp(data, starts[order], lengths[order], groups)
        if lcp is not None:
            return SuffixArray(order, lcp)
        hash_base = random.Random(hash_base).getrandbits(64) | 1
    raise ArithmeticError(f"suffix hashes collided under {_MAX_ATTEMPTS} bases")


@dataclass(frozen=True)
class _SuffixComparator:
    data: np.ndarray
    hashes: PrefixHashes
    starts: np.ndarray
    lengths: np.ndarray

    def is_before(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return whether each suffix in `left_idx` sorts strictly before the corresponding one in `right_idx`."""
        left = self.starts[left_idx]
        right = self.starts[right_idx]
        min_lengths = np.minimum(self.lengths[left_idx], self.lengths[right_idx])
        lcp = np.zeros_like(min_lengths)
        for power in reversed(range(int(min_lengths.max()).bit_length())):
            candidate = np.minimum(lcp + (1 << power), min_lengths)
            lcp = np.where(
                self.hashes.of(left, candidate) == self.hashes.of(right, candidate),
                candidate,
                lcp,
            )
        is_byte_less = self.data[left + lcp] < self.data[right + lcp]
        return np.where(lcp < min_lengths, is_byte_less, lcp < self.lengths[right_idx])


def _mergesort(comparator: _SuffixComparator, groups: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, inserting each suffix of the right run into the left run by binary search."""
    order = np.arange(len(groups))
    indices = np.arange(len(groups))
    index_in_group = indices - np.searchsorted(groups, groups)
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        right_idx = np.flatnonzero(index_in_group & width)
        high = right_idx - index_in_group[right_idx] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = comparator.is_before(order[right_idx[active]], order[middle])
            high[active[is_before]], low[active[~is_before]] = (
                middle[is_before],
                middle[~is_before] + 1,
            )
        sort_keys = 2 * indices + 1
        sort_keys[right_idx] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
    return order


def _compute_verified_lcp(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> np.ndarray | None:
    """Return each suffix's exact LCP length with its predecessor in the group, or None if any pair is out of order."""
    indices = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    windows = sliding_window_view(data, lengths.max(initial=0) + 1)
    mismatches = windows[starts[indices - 1]] != windows[starts[indices]]
    min_lengths = np.minimum(lengths[indices - 1], lengths[indices])
    mismatches[np.arange(len(indices)), min_lengths] = True
    pair_lcp = mismatches.argmax(axis=1)
    is_byte_less = (
        data[starts[indices - 1] + pair_lcp] < data[starts[indices] + pair_lcp]
    )
    if not np.where(
        pair_lcp < min_lengths, is_byte_less, pair_lcp == lengths[indices - 1]
    ).all():
        return None
    lcp = np.zeros(len(starts), np.int64)
    lcp[indices] = pair_lcp
    return lcp
