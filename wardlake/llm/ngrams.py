"""Character n-grams of whole text columns as slots of a fixed table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case code points of a text column and the offset of each row. Every row has a space before and
    after it, and runs of white space are one space, so that n-grams know where words begin and end."""
    text = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    lengths = pc.utf8_length(text).to_numpy(zero_copy_only=False) + 2
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    code = np.frombuffer(f" {'  '.join(text.to_pylist())} ".encode("utf-32-le"), np.uint32)[: offsets[-1]].copy()
    code[(code >= 9) & (code <= 13)] = 32
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 32) | (code[:-1] != 32)
    keep[offsets[:-1]] = True
    return code[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def slots(code: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The slot, below ``2 ** bits``, of the ``size``-gram that starts at each character."""
    count = max(0, len(code) - size + 1)
    out = np.full(count, size, np.uint32)
    for k in range(size):
        out *= np.uint32(0x9E3779B1)
        out += code[k : k + count]
        out ^= out >> np.uint32(15)
    out *= np.uint32(0x85EBCA6B)
    return out >> np.uint32(32 - bits)
