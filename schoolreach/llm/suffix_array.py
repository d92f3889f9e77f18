"""Suffix arrays of byte strings by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np

WORD = 8
DEPTH = 56  # bytes that the order takes into account


def words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts as they do; fewer at the end."""
    out = np.concatenate([data, np.zeros(WORD, np.uint8)]).astype(np.uint64)
    for shift in (1, 2, 4):
        out = (out[:-shift] << np.uint64(8 * shift)) | out[shift:]
    return out[:len(data)]


def smaller_types(data: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one. The last one is not."""
    n = len(data)
    differs = np.append(data[:-1] != data[1:], True)
    after = np.minimum.accumulate(np.where(differs, np.arange(n, dtype=np.int32), np.int32(n))[::-1])[::-1]
    return np.append(data[:-1] < data[1:], False)[after]


def sorted_by_words(starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``starts`` in ascending order of the ``DEPTH`` bytes from there on; ``order`` is ``words`` of the text.

    Each step sorts by eight more bytes, and only what is still equal.
    """
    starts = starts[np.argsort(order[starts])]
    equal = np.zeros(len(starts) + 1, bool)
    equal[1:-1] = order[starts[1:]] == order[starts[:-1]]
    for k in range(WORD, DEPTH, WORD):
        at = np.flatnonzero(equal[:-1] | equal[1:])
        if not len(at):
            break
        group = (~equal[at]).cumsum()
        found = starts[at]
        key = order[found + k]
        by_key = np.lexsort((key, group))
        starts[at], key = found[by_key], key[by_key]
        equal[at[1:]] &= key[1:] == key[:-1]
    return starts


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``data`` in ascending order of their first ``DEPTH`` bytes.

    Only leftmost-smaller suffixes are sorted. Each other suffix starts one byte
    before one that is already in its place, so two passes over the buckets of first
    bytes put it there. A pass handles all suffixes of a bucket that it knows at once.
    """
    n = len(data)
    smaller = smaller_types(data)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    order = words(np.concatenate([data, np.zeros(DEPTH, np.uint8)]))
    leftmost = sorted_by_words(leftmost, order)
    counts = np.bincount(data, minlength=256)
    ends = counts.cumsum()
    starts = ends - counts
    array = np.zeros(n, np.int32)

    def place(found: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes, in order, on the next free places of their buckets."""
        first = data[found]
        by_byte = np.argsort(first, kind="stable")
        first = first[by_byte]
        amounts = np.bincount(first, minlength=256)
        rank = np.arange(len(found)) - (amounts.cumsum() - amounts)[first]
        array[free[first] + step * rank] = found[by_byte]
        free += step * amounts

    def before(block: np.ndarray, kind: bool) -> np.ndarray:
        found = block[block > 0] - 1
        return found[smaller[found] == kind]

    left = data[leftmost]
    by_bucket = np.searchsorted(left, np.arange(257))
    free = starts.copy()
    place(np.array([n - 1], np.int32), free, 1)
    for byte in np.flatnonzero(counts):
        done = starts[byte]
        while done < free[byte]:
            done, block = free[byte], array[done:free[byte]]
            place(before(block, False), free, 1)
        place(before(leftmost[by_bucket[byte]:by_bucket[byte + 1]], False), free, 1)
    larger, free = free, ends - 1
    for byte in np.flatnonzero(counts)[::-1]:
        done = ends[byte] - 1
        while done > free[byte]:
            done, block = free[byte], array[free[byte] + 1:done + 1][::-1]
            place(before(block, True), free, -1)
        place(before(array[starts[byte]:larger[byte]][::-1], True), free, -1)
    return array
