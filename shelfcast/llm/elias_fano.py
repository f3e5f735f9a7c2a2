"""Monotone sequences in little more than two bits a value beyond their low bits, read in place."""

from __future__ import annotations

import numpy as np


class EliasFano:
    """A non-decreasing sequence of non-negative integers below 2**63.

    Low bits lie side by side in one bit array. High bits are counts in unary in another,
    with the number of ones before every 64 bits, so that any value is found without decoding the rest.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.size, n = len(values), max(1, len(values))
        self.low_bits = min(56, max(0, (int(values[-1] + 1) if len(values) else 1) // n).bit_length())
        values = values.astype(np.uint64)
        at = np.arange(self.size, dtype=np.uint64) * np.uint64(self.low_bits)
        low, shift = values & np.uint64((1 << self.low_bits) - 1), at & np.uint64(63)
        words = np.zeros(self.size * self.low_bits // 64 + 2, np.uint64)
        np.bitwise_or.at(words, at >> np.uint64(6), low << shift)
        over = shift + np.uint64(self.low_bits) > 64
        np.bitwise_or.at(words, (at[over] >> np.uint64(6)) + np.uint64(1), low[over] >> (np.uint64(64) - shift[over]))
        self.low = words
        ones = (values >> np.uint64(self.low_bits)) + np.arange(self.size, dtype=np.uint64)
        self.high = np.zeros((int(ones[-1]) if self.size else 0) // 64 + 1, np.uint64)
        np.bitwise_or.at(self.high, ones >> np.uint64(6), np.uint64(1) << (ones & np.uint64(63)))
        self.before = np.cumsum(np.bitwise_count(self.high), dtype=np.int64) - np.bitwise_count(self.high)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, i, "right") - 1
        bits, left = self.high[word], i - self.before[word]
        place = np.zeros(len(i), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):  # where the wanted one is within its 64 bits
            ones = np.bitwise_count((bits >> place) & np.uint64((1 << step) - 1))
            beyond = left >= ones
            left, place = left - np.where(beyond, ones, 0), place + np.where(beyond, np.uint64(step), np.uint64(0))
        high = word.astype(np.uint64) * np.uint64(64) + place - i.astype(np.uint64)
        at = i.astype(np.uint64) * np.uint64(self.low_bits)
        shift = at & np.uint64(63)
        low = self.low[at >> np.uint64(6)] >> shift
        low |= np.where(shift > 0, self.low[(at >> np.uint64(6)) + np.uint64(1)] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return (high << np.uint64(self.low_bits)) | (low & np.uint64((1 << self.low_bits) - 1))

    def successor(self, value: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Index of the first entry in [first, last) that is not below ``value``; ``last`` if there is none."""
        low, high = first.copy(), last.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            below = self[middle] < value[open_]
            low[open_], high[open_] = np.where(below, middle + 1, low[open_]), np.where(below, high[open_], middle)
        return low
