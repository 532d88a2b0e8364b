"""Suffix sorting with logarithmic-time comparisons, using polynomial prefix hashes or exact substring ids."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np

from hexloom.llm.batches import vectorized_bisect, concat_ranges

# Odd multipliers for hashes modulo 2**64. All but the first are fallbacks for hash collisions.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


class SuffixComparer(ABC):
    """Base class for vectorized comparison of suffix pairs in an array of ``symbols``."""

    symbols: np.ndarray

    @abstractmethod
    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, capped at ``limit``."""

    def in_order(
        self,
        left: np.ndarray,
        left_size: np.ndarray,
        right: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Return whether each left string is lexicographically less than or equal to its right string."""
        lcp = self.common_extension(left, right, np.minimum(left_size, right_size))
        is_less = self.symbols.take(left + lcp, mode="clip") < self.symbols.take(
            right + lcp, mode="clip"
        )
        return (lcp == left_size) | ((lcp < right_size) & is_less)


class PrefixHashes(SuffixComparer):
    """Polynomial hashes over an array of symbols, stored as prefix sums of ``symbol * base ** position``."""

    def __init__(self, symbols: np.ndarray, base: int = HASH_BASES[0]):
        self.symbols = symbols
        self._base = base
        self._powers = np.cumprod(np.full(len(symbols) + 1, base, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols.astype(np.uint64) * self._powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Return substring hashes, which depend only on content, not on the source array or offset."""
        inverse_power = np.uint64(pow(self._base, -len(self.symbols), 2**64))
        return (
            (self._sums[stops] - self._sums[starts])
            * self._powers[::-1][starts]
            * inverse_power
        )

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Find each LCP length by binary search. A hash collision causes an overestimate."""
        left_start = self._sums[left]
        left_scale = self._powers[right]
        right_start = self._sums[right]
        right_scale = self._powers[left]
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(length + (1 << bit), limit)
            left_hash = (self._sums[left + candidate] - left_start) * left_scale
            length = np.where(
                left_hash
                == (self._sums[right + candidate] - right_start) * right_scale,
                candidate,
                length,
            )
        return length


class ExactSubstringIds(SuffixComparer):
    """Assigns ids to all substrings of power-of-two length up to ``max_length`` (Karp, Miller and Rosenberg, 1972).

    Unlike hashes, these ids cannot collide. They cost one sort and one array per length.
    """

    def __init__(self, symbols: np.ndarray, max_length: int):
        self.symbols = symbols
        self._names = [np.unique(symbols, return_inverse=True)[1]]
        for bit in range(max_length.bit_length() - 1):
            half_ids = self._names[-1]
            self._names.append(
                np.unique(
                    half_ids * len(symbols) + np.roll(half_ids, -(1 << bit)),
                    return_inverse=True,
                )[1]
            )

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for bit, ids in reversed(list(enumerate(self._names))):
            is_equal = ids.take(left + length, mode="clip") == ids.take(
                right + length, mode="clip"
            )
            length[is_equal & (length + (1 << bit) <= limit)] += 1 << bit
        return length


def _merge_sort(
    count: int, in_order: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Argsort by bottom-up merge sort, vectorized per level: each right-run element is bisected into its left run."""
    order, width = np.arange(count), 1
    while width < count:
        is_right = np.arange(count) // width % 2 == 1
        right = np.flatnonzero(is_right)
        left_end = right - right % width
        insertion_points = vectorized_bisect(
            left_end - width,
            left_end,
            lambda i, mid: in_order(order[mid], order[right[i]]),
        )
        # The running maximum is a no-op unless hashes collide, in which case it keeps the result a permutation.
        from_right = np.zeros(count, bool)
        from_right[np.maximum.accumulate(insertion_points) + right % width] = True
        order[from_right], order[~from_right] = order[is_right], order[~is_right]
        width *= 2
    return order


def sort_suffixes(
    symbols: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    bases: Sequence[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the strings at ``starts`` and each one's LCP length with its predecessor.

    The result is exact. Adjacent strings are verified symbol by symbol, which validates the whole order,
    and a hash collision triggers a retry with the next base. Adversarial input that collides for every
    base, such as a Thue-Morse sequence, falls back to exact substring ids.
    """

    def try_sort(comparer: SuffixComparer) -> tuple[np.ndarray, np.ndarray] | None:
        def in_order(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return comparer.in_order(
                starts[left], sizes[left], starts[right], sizes[right]
            )

        order = _merge_sort(len(starts), in_order)
        prev, curr = order[:-1], order[1:]
        lcp = comparer.common_extension(
            starts[prev], starts[curr], np.minimum(sizes[prev], sizes[curr])
        )
        prefixes_match = np.array_equal(
            symbols[concat_ranges(starts[prev], lcp)],
            symbols[concat_ranges(starts[curr], lcp)],
        )
        return (
            (order, np.concatenate([[0], lcp]))
            if prefixes_match and in_order(prev, curr).all()
            else None
        )

    for base in bases:
        if result := try_sort(PrefixHashes(symbols, base)):
            return result
    return try_sort(ExactSubstringIds(symbols, int(sizes.max())))
