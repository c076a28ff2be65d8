"""The pieces that occur in many short texts, and dynamic programs over all of these lattices at once.

Texts are words mostly, and a corpus has millions of different ones. Instead of a Python loop over each word, every
step here moves all texts of a batch on by one character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHARACTERS_AT_ONCE = 1 << 16


@dataclass
class Lattice:
    """Text t has the nodes ``first[t]`` to ``last[t]``, one before each character and one at the end. Edge e leads
    from node ``start[e]`` to ``end[e]`` by a piece; piece -1 stands for a character that is none, of code
    ``letter[e]``. Edges are in groups of the same end, the longest first; ``steps`` holds, for each distance from the
    beginning of a text, the edges that end there and where their groups begin."""

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    letter: np.ndarray
    steps: list[tuple[slice, np.ndarray]]

    def best(self, weight: np.ndarray) -> np.ndarray:
        """The greatest weight of a path from the text's beginning to each node."""
        value = np.zeros(self.last[-1] + 1)
        for edges, groups in self.steps:
            total = value[self.start[edges]] + weight[edges]
            value[self.end[edges][groups]] = np.maximum.reduceat(total, groups)
        return value

    def log_sum(self, weight: np.ndarray) -> np.ndarray:
        """The logarithm of the summed probability of all paths to each node."""
        value = np.zeros(self.last[-1] + 1)
        for edges, groups in self.steps:
            total = value[self.start[edges]] + weight[edges]
            top = np.maximum.reduceat(total, groups)
            size = np.diff(np.append(groups, len(total)))
            value[self.end[edges][groups]] = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, size)), groups))
        return value

    def shares(self, weight: np.ndarray) -> np.ndarray:
        """How likely each edge is part of its text's segmentation, over all of them."""
        value = self.log_sum(weight)
        share, reached = np.zeros(len(self.start)), np.zeros(len(value))
        reached[self.last] = 1
        for edges, _ in reversed(self.steps):
            start, end = self.start[edges], self.end[edges]
            share[edges] = reached[end] * np.exp(value[start] + weight[edges] - value[end])
            np.add.at(reached, start, share[edges])
        return share


class PieceTrie:
    """The pieces by their characters: a state for each beginning of a piece, state 0 for none yet."""

    def __init__(self, pieces: dict[str, int]):
        beginnings = sorted({x[:k] for x in pieces for k in range(1, len(x) + 1)})
        state = {"": 0} | {x: i for i, x in enumerate(beginnings, 1)}
        keys = np.array([state[x[:-1]] << 21 | ord(x[-1]) for x in beginnings], np.int64)
        order = np.argsort(keys)
        self.keys, self.next = keys[order], order + 1
        self.piece = np.array([-1, *(pieces.get(x, -1) for x in beginnings)], np.int64)

    def lattice(self, texts: list[str]) -> Lattice:
        """The lattice of texts that aren't empty."""
        length = np.array([len(x) for x in texts], np.int64)
        code = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        text, after = np.repeat(np.arange(len(texts)), length), np.cumsum(length)
        at, state, size, found = np.arange(len(code)), np.zeros(len(code), np.int64), 0, []
        while len(at):
            key = state << 21 | code[at + size]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes_on = self.keys[place] == key
            state, size = np.where(goes_on, self.next[place], 0), size + 1
            piece = self.piece[state]
            ends = (piece >= 0) | (size == 1)
            found.append((at[ends], np.full(ends.sum(), size), piece[ends]))
            goes_on &= at + size < after[text[at]]
            at, state = at[goes_on], state[goes_on]
        at, size, piece = (np.concatenate(x) for x in zip(*reversed(found), strict=True))
        first = after - length + np.arange(len(texts))
        start = at + text[at]
        end = start + size
        distance = end - first[text[at]]
        order = np.argsort(distance * (len(code) + len(texts) + 1) + end, kind="stable")
        start, end, distance, at, piece = (x[order] for x in (start, end, distance, at, piece))
        groups = np.flatnonzero(np.diff(end, prepend=-1))
        limits = np.searchsorted(distance, np.arange(1, length.max() + 2))
        inner = np.searchsorted(groups, limits)
        steps = [(slice(a, b), groups[i:j] - a) for a, b, i, j in zip(limits[:-1], limits[1:], inner[:-1], inner[1:], strict=True)]
        return Lattice(first, first + length, start, end, piece, code[at], steps)


def portions(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts with a bounded number of characters; a longer text comes alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > CHARACTERS_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def letter_bytes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of characters, one after another, and how many each has."""
    data = np.frombuffer(letters.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
    return data, 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
