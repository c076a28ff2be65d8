"""Remove runs of lines that an earlier document, or an earlier place of the same one, already has.

How long a run has to be is measured in words, so one line can be a run, and so can several short ones. Two kinds of
windows make up every such run: the shortest one from a line on, and the shortest one up to a line. Blocks of documents
look up in which document each of their windows comes first; its lines are deleted wherever it starts later.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlake.llm.blocks import REQUEST, answers, in_blocks, requests, shard_bits
from wardlake.llm.words import SPACES, Words, run_codes, split_words

NEWLINE = np.arange(256) == 10
WHOLE = np.uint64(0x5851F42D4C957F2D)  # tells a short document from equal lines within a longer one


def _windows(lines: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first line of each window, the line after its last, and its hash."""
    inside = ~SPACES[lines.data]
    begun = np.concatenate([[0], np.cumsum(inside[1:] & ~inside[:-1])])
    words = np.maximum(inside[lines.start] + begun[lines.end - 1] - begun[lines.start], 1)  # white space counts as one
    total, line, doc = np.concatenate([[0], np.cumsum(words)]), np.arange(len(words)), lines.doc
    end = np.searchsorted(total, total[:-1] + size)
    start = np.searchsorted(total, total[1:] - size, "right") - 1
    onward = end <= lines.first[doc + 1]
    back = (start >= lines.first[doc]) & (end[start] != line + 1)
    short = np.flatnonzero((lines.counts > 0) & (np.diff(total[lines.first]) < size))
    first = np.concatenate([line[onward], start[back], lines.first[short]])
    last = np.concatenate([end[onward], line[back] + 1, lines.first[short + 1]])
    codes = run_codes(lines.code, first, last)
    codes[len(codes) - len(short) :] ^= WHOLE
    return first, last, codes


class _Block:
    """Documents in the order of their ids, and their windows: window i has hash ``keys[of[i]]`` and starts at
    ``place[i]``; ``low`` is the first place of each hash. Rows that repeat an id have the same places."""

    def __init__(self, table: pa.Table, size: int):
        self.table = table.sort_by("doc_id")
        self.lines = split_words(self.table.column("text").combine_chunks(), NEWLINE)
        self.first, self.last, codes = _windows(self.lines, size)
        self.keys, self.of = np.unique(codes, return_inverse=True)
        begins = self.lines.first
        same = pc.rank(self.table.column("doc_id"), tiebreaker="min").to_numpy().astype(np.int64) - 1
        doc = self.lines.doc[self.first]
        self.place = self.first - begins[doc] + begins[same[doc]]
        self.low = np.full(len(self.keys), len(self.lines.code))
        np.minimum.at(self.low, self.of, self.place)


def remove_repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """Documents without runs of lines of ``size`` or more words together that also start earlier: in a document of a
    smaller id, or farther up in the same one.

    ``docs`` has ``doc_id`` and ``text``. Lines are compared as they are; empty lines don't count and stay. A document
    of fewer words is one run as a whole, and goes if an earlier document has just the same lines. A run may overlap
    its earlier place, so of a line repeated over and over the first one stays. Returns ``doc_id``, ``n_lines``,
    ``n_removed`` and ``kept``, the text without the deleted lines. A null text stays null and has no lines; rows that
    repeat an id and its text are treated alike; an empty table gives no rows. A block of documents is held in memory
    at a time, so the longest text sets what a task needs.
    """
    kind = dict(docs.dtypes)["doc_id"]
    blocks, bits = shard_bits(docs)
    placed = in_blocks(docs, blocks)

    def ask(table: pa.Table) -> pa.Table:
        own = _Block(table, size)
        asked = requests(table.column("block")[0].as_py(), own.keys, bits)
        ids = own.table.column("doc_id").combine_chunks().take(pa.array(np.searchsorted(own.lines.first, own.low, "right") - 1))
        ends = np.cumsum([0, *(len(k.as_buffer()) // 8 for k in asked.column("keys"))])
        return asked.append_column("ids", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids))

    def answer(table: pa.Table) -> pa.Table:
        """For each hash of a block, whether no other block has it in an earlier document."""
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")]
        rank = pc.rank(table.column("ids").combine_chunks().flatten(), tiebreaker="dense").to_numpy()
        different, of = np.unique(np.concatenate(keys), return_inverse=True)
        low = np.full(len(different), len(rank) + 1, rank.dtype)
        np.minimum.at(low, of, rank)
        found = np.split((rank == low[of]).astype(np.uint8), np.cumsum([len(k) for k in keys])[:-1])
        return table.select(["block", "shard"]).append_column("answer", pa.array([x.tobytes() for x in found], pa.binary()))

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Block(table, size)
        lines, later = own.lines, (answers(replies, "u1")[own.of] == 0) | (own.place > own.low[own.of])
        cover = np.bincount(own.first[later], minlength=len(lines.code) + 1) - np.bincount(own.last[later], minlength=len(lines.code) + 1)
        gone = np.cumsum(cover[:-1]) > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[lines.first])
        texts = own.table.column("text").to_pylist()
        for d in np.flatnonzero(removed):
            stays = iter(~gone[lines.first[d] : lines.first[d + 1]])
            texts[d] = "\n".join(x for x in texts[d].split("\n") if not x or next(stays))
        return pa.table({"doc_id": own.table.column("doc_id"), "n_lines": pa.array(lines.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(texts, pa.string())})

    found = placed.groupBy("block").applyInArrow(ask, f"{REQUEST}, ids array<{kind}>").groupBy("shard").applyInArrow(answer, "block long, shard int, answer binary")
    return placed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(remove, f"doc_id {kind}, n_lines long, n_removed long, kept string")
