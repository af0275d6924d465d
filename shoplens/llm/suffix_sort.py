"""Sort suffixes of a byte string by their first bytes, comparing them by hashes.

Prefix sums of a polynomial give the hash of any substring, and binary search
over lengths then finds how far two suffixes agree, so a comparison takes a
number of steps that is logarithmic in the length.  All comparisons of one
step of a merge sort are made together.
"""

from __future__ import annotations

import numpy as np


class Hashes:
    """Hashes of all substrings of ``data``, for one odd base."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        powers = np.full(len(data) + 1, base, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        inverse = np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, out=inverse)

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``most``."""
        length = np.zeros(len(a), np.int64)
        step = 1 << (most.bit_length() - 1)
        while step:
            longer = length + step
            end = np.minimum(longer, most)
            left = (self.sums[a + end] - self.sums[a + length]) * self.inverse[a + length]
            right = (self.sums[b + end] - self.sums[b + length]) * self.inverse[b + length]
            length = np.where((longer <= most) & (left == right), longer, length)
            step >>= 1
        return length


def _merge_sort(data: np.ndarray, items: np.ndarray, first: np.ndarray, last: np.ndarray, most: int, hashes: Hashes) -> np.ndarray:
    """Sort suffixes within blocks; the block of the item in slot i has the slots ``first[i]`` to ``last[i]``."""
    slots = np.arange(len(items))
    width, largest = 1, int((last - first).max(initial=0))
    while width < largest:
        run = (slots - first) // width
        other = np.minimum(first + (run ^ 1) * width, last)
        low, high = other.copy(), np.minimum(other + width, last)
        todo = np.flatnonzero(low < high)
        while len(todo):  # how many items of the other run come before this one
            middle = (low[todo] + high[todo]) // 2
            mine, theirs = items[todo], items[middle]
            same = hashes.common(mine, theirs, most)
            inside = np.minimum(same, most - 1)
            smaller = np.where(same == most, theirs < mine, data[theirs + inside] < data[mine + inside])
            low[todo] = np.where(smaller, middle + 1, low[todo])
            high[todo] = np.where(smaller, high[todo], middle)
            todo = todo[low[todo] < high[todo]]
        place = first + (run & ~1) * width + (slots - first - run * width) + (low - other)
        items = items[np.argsort(place)]
        width *= 2
    return items


def repeated(data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes begin with ``length`` bytes that an earlier suffix of the same group begins with.

    ``suffixes`` are ascending places in ``data`` with at least ``length``
    bytes after them.  Suffixes found equal by hash are compared byte by
    byte; if a hash has misled the sort, it starts again with another base.
    """
    begin = np.zeros(len(suffixes), np.uint64)
    for i in range(min(8, length)):
        begin = (begin << np.uint64(8)) | data[suffixes + i].astype(np.uint64)
    order = np.lexsort((begin, groups))
    edge = np.append(True, (begin[order][1:] != begin[order][:-1]) | (groups[order][1:] != groups[order][:-1]))
    starts = np.flatnonzero(edge)
    sizes = np.diff(np.append(starts, len(order)))
    alone = np.repeat(sizes == 1, sizes)
    order, sizes = order[~alone], sizes[sizes > 1]
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = first + np.repeat(sizes, sizes)

    out = np.zeros(len(suffixes), bool)
    base = 0x9E3779B97F4A7C15
    while len(order):
        hashes = Hashes(data, base)
        items = _merge_sort(data, suffixes[order], first, last, length, hashes)
        inner = np.flatnonzero(first[1:] == first[:-1]) + 1
        equal = inner[hashes.common(items[inner - 1], items[inner], length) == length]
        if all(
            (data[items[part - 1][:, None] + np.arange(length)] == data[items[part][:, None] + np.arange(length)]).all()
            for part in np.array_split(equal, len(equal) // 20_000 + 1)
        ):
            out[np.searchsorted(suffixes, items[equal])] = True
            break
        base = (base * 6364136223846793005 + 1442695040888963406) % 2**64 | 1
    return out
