"""Find benchmark texts in documents by a Wu-Manber search over words.

A benchmark item is looked for as its windows of 13 consecutive words. For each window length the search has a
shift table over hashed blocks of two words: where the block under the cursor ends no window, the cursor moves on
by as many words as no window can end in. Where a block does end windows, its bucket lists them, and their words
are compared one by one with the document's. The cursor runs at many places of the text at once, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.words import NOT_ALPHANUMERIC, Words, ranges, run_codes, slices, split_words
from wardlake.operators.components import store

WINDOW = 13
#: Benchmark text in one search table, which takes some 35 times as much of the driver's memory to build. More text is
#: searched in further passes, each with a table of this size.
TABLE_BYTES = 16 << 20
CURSORS = 4096


@dataclass
class SearchTable:
    """Windows of one length over the benchmark's words, ``code``. Window i begins at ``windows[i]``, its last block has
    slot ``last[i]`` (in ascending order), and it occurs in ``items[item_of[i]:item_of[i + 1]]``. ``shift`` tells for each
    slot how far a block in it is from the end of a window at least."""

    size: int
    block: int
    code: np.ndarray
    shift: np.ndarray
    windows: np.ndarray = None
    last: np.ndarray = None
    items: np.ndarray = None
    item_of: np.ndarray = None

    def slots(self, code: np.ndarray) -> np.ndarray:
        """Slot of the block that ends at each word."""
        mixed = code if self.block == 1 else code ^ np.concatenate([[np.uint64(0)], code[:-1] * np.uint64(0x9E3779B97F4A7C15)])
        return (mixed >> np.uint64(64 - len(self.shift).bit_length() + 1)).astype(np.int64)


def _table(size: int, code: np.ndarray, start: np.ndarray, item: np.ndarray) -> SearchTable:
    """The table of the windows that begin at ``start``, each in its ``item``. Equal windows are kept once."""
    block, bits = min(2, size), max(12, len(start).bit_length() + 4)
    table = SearchTable(size, block, code, np.full(1 << bits, size - block + 1, np.uint8))
    _, at, window = np.unique(run_codes(code, start, start + size), return_index=True, return_inverse=True)
    slots, start = table.slots(code), start[at]
    for end in range(block - 1, size):  # shifts fall, so the smallest one stays
        table.shift[slots[start + end]] = size - 1 - end
    last = slots[start + size - 1]
    order = np.argsort(last, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    pairs = np.unique(rank[window] * (int(item.max()) + 1) + item)
    of, items = np.divmod(pairs, int(item.max()) + 1)
    table.windows, table.last, table.items = start[order], last[order], items
    table.item_of = np.searchsorted(of, np.arange(len(order) + 1))
    return table


def build_tables(texts: pa.Array, window: int = WINDOW) -> list[SearchTable]:
    """One search table per window length, all over the same words; items are numbered by their place in ``texts``."""
    parts = [
        split_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))
    ]
    code = np.concatenate([np.zeros(0, np.uint64), *[p.code for p in parts]])
    counts = np.concatenate([np.zeros(0, np.int64), *[p.counts for p in parts]])
    first, sizes, tables = np.cumsum(counts) - counts, np.minimum(counts, window), []
    for size in np.unique(sizes[sizes > 0]):
        items = np.flatnonzero(sizes == size)
        n_windows = counts[items] - size + 1
        tables.append(_table(int(size), code, ranges(first[items], n_windows), np.repeat(items, n_windows)))
    return tables


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges [first, last): the index of the range and each number in it."""
    count = last - first
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def search(table: SearchTable, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences as (index of the first word, index of the window)."""
    total = len(words.code)
    if total < table.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    slots = table.slots(words.code)
    bounds = np.linspace(table.size - 1, total, min(CURSORS, total) + 1).astype(np.int64)
    at, stop, ends = bounds[:-1], bounds[1:], []
    while len(at := at[(open_ := at < stop)]):
        stop = stop[open_]
        step = table.shift[slots[at]]
        ends.append(at[step == 0])
        at = at + np.maximum(step, 1)
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    first_of_doc = words.first[np.searchsorted(words.first, end, "right") - 1]
    end = end[end - table.size + 1 >= first_of_doc]  # a window lies in one document
    owner, window = _expand(*(np.searchsorted(table.last, slots[end], side) for side in ("left", "right")))
    start = end[owner] - table.size + 1
    for k in range(table.size):
        same = words.code[start + k] == table.code[table.windows[window] + k]
        start, window = start[same], window[same]
    return start, window


def _mark(tables: list[SearchTable], ids: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to ``hit`` (a bit per word) and ``items`` what these tables find."""
    for batch in slices(batches):
        words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
        cover = np.zeros(len(words.code) + 1, np.int64)
        doc_items = [np.zeros((0, 2), np.int64)]
        for table in tables:
            start, window = search(table, words)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + table.size, -1)
            owner, item = _expand(table.item_of[window], table.item_of[window + 1])
            doc_items.append(np.stack([np.searchsorted(words.first, start[owner], "right") - 1, table.items[item]], axis=1))
        covered = np.cumsum(cover[:-1]) > 0
        pairs = np.unique(np.concatenate(doc_items), axis=0)
        limits = np.searchsorted(pairs[:, 0], np.arange(batch.num_rows + 1))
        hits, items = batch.column("hit").to_pylist(), batch.column("items").to_pylist()
        n_hit = []
        for d in range(batch.num_rows):
            own = covered[words.first[d] : words.first[d + 1]]
            if hits[d]:
                own = own | np.unpackbits(np.frombuffer(hits[d], np.uint8), count=len(own)).astype(bool)
            n_hit.append(int(own.sum()))
            hits[d] = np.packbits(own).tobytes() if n_hit[-1] else b""
            items[d] = items[d] + [ids[i] for i in pairs[limits[d] : limits[d + 1], 1]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text"), pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
            ["doc", "text", "n_words", "n_hit", "hit", "items"],
        )


def _parts(benchmark: DataFrame, table_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """The benchmark's ids and texts in parts of bounded size; the driver holds one part at a time."""
    ids, texts, held = [], [], 0
    rows = benchmark.filter(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text")
    for item, text in rows.toLocalIterator():
        if texts and held + len(text) > table_bytes:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(text)
        held += len(text)
    yield ids, texts


def _marked(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int, table_bytes: int) -> DataFrame:
    """``doc`` (a struct of the columns to ``keep``), ``text`` and what all parts of the benchmark find in it."""
    found = docs.select(F.struct(*keep).alias("doc"), "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.lit(b"").alias("hit"), F.array().cast("array<string>").alias("items"))
    schema, context = found.schema, docs.sparkSession.sparkContext
    part = None
    for ids, texts in _parts(benchmark, table_bytes):
        if part:  # finish the pass before, so that no task holds two tables
            found = store(found, "benchmark-hits")
            part.unpersist()
        part = context.broadcast((build_tables(pa.array(texts, pa.string()), window), ids))
        found = found.mapInArrow(lambda batches, part=part: _mark(*part.value, batches), schema)
    return found


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Which words of each document lie in a benchmark window, and of which items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits,
    letters a-z in either case and all characters beyond ASCII. An item of fewer than ``window`` words is one
    window. Returns ``doc_id``, ``n_words``, ``n_hit`` (words in any occurrence of a window), ``hit`` (those words,
    a bit each) and ``items`` (ids as sorted strings). Null and empty texts have no words and match nothing; an
    item without an id is called "null"; repeated rows of either table are treated alike. Documents are only read,
    never shuffled.
    """
    found = _marked(docs, benchmark, ["doc_id"], window, table_bytes)
    return found.select("doc.doc_id", "n_words", "n_hit", "hit", F.array_sort(F.array_distinct("items")).alias("items"))


def contaminated() -> Column:
    """Condition on ``find_benchmark``'s rows: at least a twentieth of the words, and one at least, are benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated rows, all columns as they were."""
    others = [c for c in docs.columns if c != "text"]
    found = _marked(docs, benchmark, others, WINDOW, TABLE_BYTES).filter(~contaminated())
    return found.select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
