"""Task-local suffix array construction with logarithmic-time comparisons.

Polynomial prefix hashes give the hash of any substring in constant time, so a binary search finds
the longest common prefix (LCP) of two suffixes and the next byte determines their order. A
vectorized mergesort compares thousands of suffixes at a time. Hashes can collide, so the result is
verified byte by byte.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from yardcast.llm import ragged

# Odd bases for the polynomial hash modulo 2**64. A collision triggers a retry with the next base.
HASH_BASES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Number of leading bytes, read as two integers, used to presort the suffixes before merging.
_HEAD_BYTES = 16


class SuffixArray(NamedTuple):
    """Suffix indices in ascending order, and each suffix's LCP length with its predecessor."""

    order: np.ndarray
    shared: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bases: tuple[int, ...] = HASH_BASES,
) -> SuffixArray:
    """Sort the suffixes of ``data`` that begin at ``starts``, truncated to ``lengths``."""
    depth = max(int(lengths.max(initial=0)), _HEAD_BYTES) + 1
    data = np.pad(data, (0, depth))
    heads = sliding_window_view(data, _HEAD_BYTES)[starts]
    heads *= np.arange(_HEAD_BYTES) < lengths[:, None]
    high, low = heads.view(">u8").T.astype(np.uint64)
    head_order = np.argsort(low)
    head_order = head_order[np.argsort(high[head_order], kind="stable")]
    group_sizes = np.diff(
        np.flatnonzero(ragged.run_start_mask(high[head_order], low[head_order])),
        append=len(low),
    )

    for base in bases:
        order = _mergesort(
            head_order.copy(), group_sizes, _HashedSuffixes(data, starts, lengths, base)
        )
        lcp = _compute_verified_lcp(
            sliding_window_view(data, depth)[starts[order]], lengths[order]
        )
        if lcp is not None:
            return SuffixArray(order, lcp)
    raise ArithmeticError(
        "the hashes of two different strings collide under every base"
    )


class _HashedSuffixes:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        powers = np.full(len(data), base, np.uint64)
        np.cumprod(powers, out=powers)
        self._scales = powers[starts]
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(np.multiply(powers, data, out=powers), out=self._prefixes[1:])

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the elementwise lexicographic comparison ``left <= right`` of the suffixes."""
        lcp = self._common_extension(left, right)
        is_smaller = (
            self._data[self._starts[left] + lcp] < self._data[self._starts[right] + lcp]
        )
        return (lcp == self._lengths[left]) | (
            is_smaller & (lcp < self._lengths[right])
        )

    def _common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefixes = self._prefixes
        a = self._starts[left]
        b = self._starts[right]
        # A substring's hash is scaled by the power at its start, so cross-multiply to compare.
        scale_a = self._scales[right]
        scale_b = self._scales[left]
        start_diff = prefixes[a] * scale_a - prefixes[b] * scale_b
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            is_equal = (
                prefixes[a + candidate] * scale_a - prefixes[b + candidate] * scale_b
                == start_diff
            )
            lcp = np.where(is_equal, candidate, lcp)
        return lcp


def _mergesort(
    order: np.ndarray, sizes: np.ndarray, suffixes: _HashedSuffixes
) -> np.ndarray:
    """Mergesort consecutive groups of the given sizes bottom-up, vectorizing each level's merges."""
    indices = np.arange(len(order))
    local_indices = ragged.local_indices(sizes)
    sizes = np.repeat(sizes, sizes)
    width = 1
    while (unsorted := sizes > width).any():
        indices = indices[unsorted]
        local_indices = local_indices[unsorted]
        sizes = sizes[unsorted]
        current = order[indices]
        in_right_run = local_indices & width != 0
        right_indices = np.flatnonzero(in_right_run)
        rank_in_run = local_indices[right_indices] % width
        # Binary search the left run for the insertion point of each suffix in the right run.
        high = right_indices - rank_in_run
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            go_right = suffixes.in_order(
                current[middle], current[right_indices[active]]
            )
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
        from_right = np.zeros(len(indices), dtype=bool)
        # The running maximum keeps the merge a permutation even if a hash collision broke a search.
        from_right[np.maximum.accumulate(low) + rank_in_run] = True
        order[indices[from_right]] = current[in_right_run]
        order[indices[~from_right]] = current[~in_right_run]
        width *= 2
    return order


def _compute_verified_lcp(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray | None:
    """Return the exact LCP array, or None if any adjacent rows are out of order."""
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    pairs = np.arange(len(lcp))
    is_ascending = (rows[pairs, lcp] < rows[pairs + 1, lcp]) & (lcp < lengths[1:])
    if not (is_ascending | (lcp == lengths[:-1])).all():
        return None
    return np.append(0, lcp)[: len(rows)]
