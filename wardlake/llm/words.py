"""Words of whole Arrow text columns as numpy arrays.

A column is split into words on its UTF-8 bytes at once, without a Python object per word: each word is a byte
range with a 64-bit hash. Equal words have equal hashes; different words share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that end a word: the space characters, or everything in ASCII but digits and lower-case letters.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = (np.arange(256) < 0x80) & ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    if count:
        powers[0] = 1
    return np.multiply.accumulate(powers)


def run_codes(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run of ``code``, of any length, from prefix sums of a polynomial over all of it."""
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * _powers(_BASE, len(code)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(code))[start] + (end - start).astype(np.uint64))


def range_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each byte range."""
    return run_codes(_BYTE_CODES[data], start, end)


@dataclass
class Words:
    """Words of a column: ``doc[i]``, ``start[i]``, ``end[i]`` and ``code[i]`` describe word i; the words of row d
    are ``first[d]`` up to ``first[d + 1]``; ``data`` holds the bytes that the ranges refer to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, ends_word: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Words of every row: the longest runs of bytes that don't end a word."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(ends_word[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    rows = offsets[:-1][np.diff(offsets) > 0]
    begins[rows] = inside[rows]  # a row starts a new word even where the row before ends in one
    ends = inside[:-1] & ~inside[1:]
    last = rows[1:] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, range_codes(data, start, end), np.searchsorted(start, offsets))


def window_codes(code: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, by the index of its first word."""
    count = max(0, len(code) - size + 1)
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * _powers(_BASE, len(code)), out=sums[1:])
    return mix((sums[size : size + count] - sums[:count]) * _powers(_INVERSE, count))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts have about ``most`` bytes at most (a longer text comes alone), so
    that the memory of what follows doesn't depend on how many rows a batch has."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


class WordCache:
    """Ids and figures of words that were worked out once, for all tasks of a Python worker.

    ``encode`` takes a list of words and returns the ids of all one after another, the number of ids of each, and a
    table of figures, a row per word. At most ``most`` words are kept; when they would be more, the cache starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], most: int = 1_200_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.codes, self.ids, self.figures = np.zeros(0, np.uint64), np.zeros(0, np.int32), None
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        ids, count, figures = self.encode(words)
        at = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, at, codes)
        self.first = np.insert(self.first, at, np.cumsum(count, dtype=np.int64) - count + len(self.ids))
        self.count = np.insert(self.count, at, count)
        self.figures = figures if self.figures is None else np.insert(self.figures, at, figures, axis=0)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def places(self, words: Words) -> np.ndarray:
        """Where the cache has each word; new words are worked out first. Valid until the next call."""
        codes, at, word_of = np.unique(words.code, return_index=True, return_inverse=True)
        place = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        known = place < len(self.codes)
        new[known] = self.codes[place[known]] != codes[known]
        if len(self.codes) + new.sum() > self.most:
            self._clear()
            new[:] = True
        if new.any():
            self._learn(codes[new], [words.data[words.start[i] : words.end[i]].tobytes().decode() for i in at[new]])
            place = np.searchsorted(self.codes, codes)
        return place[word_of]


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... (``count`` of them) of all ranges one after another."""
    after = np.cumsum(count, dtype=np.int64)
    return np.arange(after[-1] if len(after) else 0) + np.repeat(first - after + count, count)
