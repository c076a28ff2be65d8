"""Remove passages that occur more than once in a corpus.

A passage recurs if each of its windows of a given number of words does. Blocks of documents look up which of their
windows start anywhere else in the corpus. Recurring windows that follow each other are joined to passages; these are
compiled into Aho-Corasick automata, a small one for each few documents, whose letters are whole words. All documents
stream through them, and every word of every occurrence is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.llm.blocks import REQUEST, answers, in_blocks, requests, shard_bits
from wardlake.llm.words import Words, ranges, split_words, window_codes

#: Words of documents that share an automaton, words of passages in one automaton, and words of one pattern.
STREAMED, COMPILED, PATTERN = 50_000, 200_000, 2_000


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie in one document, and their hashes."""
    codes = window_codes(words.code, size)
    start = np.arange(len(codes))
    inside = start + size <= words.first[words.doc[start] + 1]
    return start[inside], codes[inside]


def _passages(start: np.ndarray, doc: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Word ranges of recurring windows that follow each other; a long range is cut so that no window is."""
    if not len(start):
        return []
    new = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(doc[start], prepend=-1) != 0))
    found = zip(start[new], start[np.append(new[1:], len(start)) - 1] + size, strict=True)
    step = max(PATTERN, 2 * size) - size + 1
    return [(at, min(at + step + size - 1, end)) for first, end in found for at in range(first, max(first + 1, end - size + 1), step)]


def _as_text(ids: np.ndarray, used: np.ndarray) -> str:
    """Words as characters: one for each of the words in ``used``, and one that stands for all others."""
    place = np.minimum(np.searchsorted(used, ids), len(used) - 1)
    letters = np.where(used[place] == ids, place + 2, 1)
    letters[letters >= 0xD800] += 0x800  # these code points are no characters
    return letters.astype("<u4").tobytes().decode("utf-32-le")


def locate(words: Words, start: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in an occurrence of a passage made of the recurring windows that begin at ``start``.

    Each automaton has letters of its own for the words of its passages. These are few enough for every word to have
    one, however many different words a text holds."""
    import ahocorasick

    _, ids = np.unique(words.code, return_inverse=True)
    doc, cover = words.doc, np.zeros(len(ids) + 1, np.int64)
    at = 0
    while at < len(words.first) - 1:
        to = max(at + 1, int(np.searchsorted(words.first, words.first[at] + STREAMED, "right")) - 1)
        low, high = words.first[at], words.first[to]
        found = _passages(start[np.searchsorted(start, low) : np.searchsorted(start, high)], doc, size)
        patterns = list({ids[a:b].tobytes(): (a, b) for a, b in found}.values())
        held = np.cumsum([b - a for a, b in patterns]) // COMPILED
        for part in np.unique(held):
            own = [patterns[k] for k in np.flatnonzero(held == part)]
            text = _as_text(ids[low:high], np.unique(np.concatenate([ids[a:b] for a, b in own])))
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for a, b in own:
                automaton.add_word(text[a - low : b - low])
            automaton.make_automaton()
            stream = "\0".join(text[a - low : b - low] for a, b in zip(words.first[at:to], words.first[at + 1 : to + 1], strict=True))
            hits = np.array(list(automaton.iter(stream)), np.int64).reshape(-1, 2)
            end = hits[:, 0] + 1
            shift = low - np.arange(to - at)  # the stream has one more letter after each document
            place = np.searchsorted(words.first[at:to] - shift, end - 1, "right") - 1
            np.add.at(cover, end - hits[:, 1] + shift[place], 1)
            np.add.at(cover, end + shift[place], -1)
        at = to
    return np.cumsum(cover[:-1]) > 0


def _kept_text(words: Words, removed: np.ndarray) -> pa.Array:
    """The words that stay, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    count = words.end[kept] - words.start[kept] + 1
    data = np.append(words.data, np.uint8(32))[ranges(words.start[kept], count)]
    after = np.concatenate([[0], np.cumsum(count)])
    data[after[1:] - 1] = 32
    offsets = after[np.searchsorted(kept, words.first)]
    keep = np.ones(len(data), bool)
    keep[offsets[1:][np.diff(offsets) > 0] - 1] = False  # no space after the last word
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, size: int) -> DataFrame:
    """Documents without the words that lie in a window of ``size`` words that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``. Words end at white space and count as they are written. Windows are judged
    on the given texts, so all occurrences go, the first one too. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words that stay joined by single spaces. Null texts have no words; a row that repeats another
    repeats its windows; an empty table gives no rows. A block of documents is held in memory at a time, so the
    longest text sets what a task needs.
    """
    blocks, bits = shard_bits(docs)
    placed = in_blocks(docs, blocks)

    def ask(table: pa.Table) -> pa.Table:
        _, codes = _windows(split_words(table.column("text").combine_chunks()), size)
        return requests(table.column("block")[0].as_py(), np.unique(codes), bits)

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")]
        keys = np.sort(np.concatenate(parts))
        twice = np.unique(keys[1:][keys[1:] == keys[:-1]])
        found = [np.isin(p, twice, assume_unique=True).astype(np.uint8).tobytes() for p in parts]
        return table.select(["block", "shard"]).append_column("answer", pa.array(found, pa.binary()))

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        words = split_words(table.column("text").combine_chunks())
        start, codes = _windows(words, size)
        _, of, count = np.unique(codes, return_inverse=True, return_counts=True)
        recurs = (answers(replies, "u1") > 0) | (count > 1)
        removed = locate(words, start[recurs[of]], size)
        gone = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "kept": _kept_text(words, removed)})

    found = placed.groupBy("block").applyInArrow(ask, REQUEST).groupBy("shard").applyInArrow(answer, "block long, shard int, answer binary")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept string"
    return placed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(remove, schema)
