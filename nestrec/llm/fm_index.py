"""A compressed full-text index of numbered words, searched backwards."""

from __future__ import annotations

import numpy as np


def first_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of ``keys`` and, for each of them, the first row of its equals in that order."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    rows = np.empty(len(keys), dtype=np.int64)
    rows[order] = np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return order, rows


class WaveletTree:
    """Bits of numbers, one level after the other, packed 64 to a word with the ones before each word counted."""

    def __init__(self, numbers: np.ndarray):
        self.levels = []
        for bit in range(int(numbers.max()).bit_length() - 1, -1, -1):
            ones = (numbers >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(numbers) // 64 + 1, dtype="<u8")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(numbers) - int(before[-1])))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def descend(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the first ``places`` entries end in the part of the last level that holds the number asked for."""
        for bit, words, before, zeros in self.levels:
            word, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(numbers >> bit & 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Index of a text of positive numbers, in which zeros part the pieces; the last number must be zero.

    Finds strings of ``length`` numbers. Sorting leaves the rows of all strings of a shorter, known length, so a search
    starts from these and goes backwards only through the numbers before them.
    """

    def __init__(self, text: np.ndarray, length: int):
        size = 1
        self.text, self.length = text, length
        self.places, rows = first_rows(text)
        while size < length:
            self.known, self.rows = size, rows
            after = np.zeros(len(text), dtype=np.int64)
            after[:-size] = rows[size:] + 1
            self.places, rows = first_rows(rows * (len(text) + 1) + after)
            size *= 2
        if size == length:
            self.known, self.rows = size, rows
        self.equals = np.bincount(self.rows, minlength=len(text))
        self.tree = WaveletTree(text[self.places - 1])
        symbols = np.arange(int(text.max()) + 1)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text))[:-1]])
        self.base = smaller - self.tree.descend(symbols, np.zeros(len(symbols), dtype=np.int64))

    def search(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows that begin with the string at each of ``starts`` in the text."""
        low = self.rows[starts + self.length - self.known]
        high = low + self.equals[low]
        for step in range(self.length - self.known - 1, -1, -1):
            number = self.text[starts + step]
            low = self.base[number] + self.tree.descend(number, low)
            high = self.base[number] + self.tree.descend(number, high)
        return low, high

    def earliest(self, starts: np.ndarray) -> np.ndarray:
        """Where the string at each of ``starts`` begins for the first time in the text."""
        low, high = self.search(starts)
        rows, ask = np.unique(low, return_inverse=True)
        ends = np.empty(len(rows), dtype=np.int64)
        ends[ask] = high
        bounds = np.stack([rows, ends], axis=1).ravel()
        return np.minimum.reduceat(np.append(self.places, len(self.text)), bounds)[::2][ask]
