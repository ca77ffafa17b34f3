"""Sorting suffixes with logarithmic comparisons over prefix hashes, in NumPy."""

from __future__ import annotations

import numpy as np

from loadcast.llm.shingles import powers, prefix_hashes


class SuffixOrder:
    """Orders positions of ``data`` by the ``length`` bytes that follow each of them.

    Two suffixes are compared at the end of their common extension, which a
    binary search over polynomial prefix hashes finds.  Hashes can collide, so
    ``equal_next`` confirms on the bytes what they call equal.
    """

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = np.concatenate([data, np.zeros(8, np.uint8)]), length
        self.hashes, self.powers = prefix_hashes(data), powers(len(data) + 1)[0]
        self.eight = np.zeros(len(data), ">u8")
        for k in range(8):
            self.eight.view(np.uint8).reshape(-1, 8)[:, k] = self.data[k:k + len(data)]
        self.eight = self.eight.astype(np.uint64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes, up to ``length``, are equal after ``a`` and ``b``."""
        low, high = np.minimum(a, b), np.maximum(a, b)
        shift, found = self.powers[high - low], np.zeros(len(a), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            fits = found + step <= self.length
            one, two = low + found, high + found
            ends = np.where(fits, step, 0)
            same = (self.hashes[one + ends] - self.hashes[one]) * shift == self.hashes[two + ends] - self.hashes[two]
            found += np.where(same & fits, step, 0)
            step >>= 1
        return found

    def less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether each suffix of ``a`` comes before that of ``b``, or is equal where that counts."""
        x, y = self.eight[a], self.eight[b]
        out = x < y
        ties = np.flatnonzero(x == y)
        if len(ties):
            a, b = a[ties], b[ties]
            size = self.common(a, b)
            out[ties] = np.where(size == self.length, or_equal[ties], self.data[a + size] < self.data[b + size])
        return out

    def sorted(self, positions: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Indices that sort ``positions`` within equal values of ``group`` (which are adjacent).

        The first eight bytes are sorted as numbers; what they leave equal is sorted by merging runs.
        """
        count, eight = len(positions), self.eight[positions]
        group = np.cumsum(np.diff(group, prepend=group[:1]) != 0)
        order = np.lexsort((eight, group))
        first = np.flatnonzero((np.diff(group[order], prepend=-1) != 0) | np.append(True, np.diff(eight[order]) != 0)[:count])
        sizes = np.diff(np.append(first, count))
        start, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
        run = 1
        active = np.flatnonzero(end - start > run)
        while len(active):
            at, low_end = active, start[active]
            within = at - low_end
            odd = (within // run) % 2 == 1
            own = low_end + within // run * run
            other = np.where(odd, own - run, own + run)
            stop = np.minimum(other + run, end[active])
            has = other < end[active]
            low, high = np.where(has, other, 0), np.where(has, stop, 0)
            begun, suffix = low.copy(), positions[order[at]]
            while True:
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    break
                middle = (low[open_] + high[open_]) // 2
                before = self.less(positions[order[middle]], suffix[open_], odd[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            to = np.where(odd, other, own) + (at - own) + (low - begun)
            order[np.where(has, to, at)] = order[at]
            run *= 2
            active = active[(end - start)[active] > run]
        return order

    def equal_next(self, positions: np.ndarray) -> np.ndarray:
        """Whether each suffix equals the one before it in ``positions``, confirmed on the bytes."""
        same = np.zeros(len(positions), bool)
        for first in range(1, len(positions), 100_000):
            a, b = positions[first - 1:first + 99_999], positions[first:first + 100_000]
            a = a[:len(b)]
            likely = np.flatnonzero(self.eight[a] == self.eight[b])
            likely = likely[self.common(a[likely], b[likely]) == self.length]
            for k in range(0, self.length, 8):
                at = min(k, self.length - 8)
                fits = self.eight[a[likely] + at] == self.eight[b[likely] + at]
                if not fits.all():
                    raise ArithmeticError("two different passages have equal hashes")
            same[first + likely] = True
        return same
