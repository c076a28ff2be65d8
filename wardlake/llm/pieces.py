"""Encoding to and decoding from a SentencePiece vocabulary by N-best segmentation.

The pieces of the vocabulary that occur in a text form a lattice, and a segmentation's score is the sum of its
pieces' scores. A forward Viterbi pass gives each place the best score of reaching it from the start. An A-star
search from the end backwards uses these scores as its heuristic; as they are exact, complete segmentations come out
in the order of their scores and no path is followed in vain.

No piece goes on after a space that follows another character, so a text's lattice falls into units, mostly words
with the space before them. A forward pass over many different units at once finds the best segmentation of each and
how much worse its second-best one is. For a text's N best segmentations, only the N - 1 units that lose least can
differ from their best, so only these are searched.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType

from wardlake.llm.lattice import PieceTrie, letter_bytes, portions
from wardlake.llm.words import WordCache, Words, range_codes, ranges, slices, text_bytes

SPACE = "▁"


class PieceModel:
    """The pieces of a SentencePiece model file with byte fallback, and the search over them."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {names[i]: (i, model.get_score(i)) for i in usable}
        #: Every beginning of a piece, with the piece's id and score where it is one itself.
        self.beginnings = {x[:k]: None for x in self.pieces for k in range(1, len(x))} | self.pieces
        #: A character without a piece becomes its bytes; that is worse than any piece.
        self.fallback = min(s for _, s in self.pieces.values() if s > -1e8) - 10
        spelled = [names[i].replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            spelled[i] = bytes([b])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_count = np.array([len(x) for x in spelled], np.int64)
        self.spelled_first = np.cumsum(self.spelled_count) - self.spelled_count
        self.trie = PieceTrie({x: i for x, (i, _) in self.pieces.items()})
        self.scores = np.array([model.get_score(i) for i in range(size)])
        self.cache = WordCache(self._best_two, most=2_000_000)

    def n_best(self, unit: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a unit, the best first, as (score, ids)."""
        unit = unit.replace(" ", SPACE)
        size, missing = len(unit), ()
        best, into = [0.0] + [-math.inf] * size, [[] for _ in range(size + 1)]
        for start in range(size):
            here, end = best[start], start + 1
            found = self.beginnings.get(unit[start], missing)
            if not found:  # the character itself is no piece
                into[end].append((start, self.fallback, -1 - start))
                best[end] = max(best[end], here + self.fallback)
            while found is not missing:
                if found:
                    piece, score = found
                    into[end].append((start, score, piece))
                    if here + score > best[end]:
                        best[end] = here + score
                end += 1
                found = self.beginnings.get(unit[start:end], missing) if end <= size else missing
        # Entries: best total score of a path, where it has come to, its order, its score so far, its linked pieces.
        # Among equal scores the path that is farthest goes on, so ties don't multiply.
        done, order, queue = [], 0, [(-best[size], size, 0, 0.0, None)]
        while queue and len(done) < n:
            _, at, _, behind, path = heapq.heappop(queue)
            if at == 0:
                done.append((behind, self._ids(unit, path)))
            for start, score, piece in into[at]:
                order += 1
                heapq.heappush(queue, (-(best[start] + score + behind), start, order, score + behind, (piece, path)))
        return done

    def _ids(self, unit: str, path: tuple | None) -> list[int]:
        ids = []
        while path:
            piece, path = path
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in unit[-1 - piece].encode()]
        return ids

    def _best_two(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ids of all units one after another, the number of ids of each, and for each its best score and how
        much worse its second-best segmentation is. These are the first two that ``n_best`` finds: the search goes
        straight to the start first, and then takes the cheapest step off that path."""
        found = [self._best_two_at_once(part) for part in portions([x.replace(" ", SPACE) for x in units])]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _best_two_at_once(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lattice = self.trie.lattice(units)
        weight = np.where(lattice.piece < 0, self.fallback, self.scores[lattice.piece])
        best = lattice.best(weight)
        loss = best[lattice.end] - (best[lattice.start] + weight)
        edge = np.zeros(len(best), np.int64)  # by which a best path comes to each node; the longest of equal ones
        tied = np.flatnonzero(loss == 0)[::-1]
        edge[lattice.end[tied]] = tied
        at, begins, on_path = lattice.last, np.zeros(len(best), bool), np.zeros(len(best), bool)
        begins[lattice.first] = True
        while len(at):
            on_path[at] = True
            at = lattice.start[edge[at]]
            at = at[~begins[at]]
        nodes = np.flatnonzero(on_path)
        path, unit = edge[nodes], np.searchsorted(lattice.last, nodes)
        data, size = letter_bytes(lattice.letter[path[lattice.piece[path] < 0]])
        count = np.ones(len(path), np.int64)
        count[lattice.piece[path] < 0] = size
        ids = np.repeat(lattice.piece[path], count)
        ids[ids < 0] = np.array(self.byte_ids)[data]
        aside = on_path[lattice.end]
        aside[path] = False
        gap = np.full(len(units), np.inf)
        np.minimum.at(gap, np.searchsorted(lattice.last, lattice.end[aside]), loss[aside])
        return ids, np.bincount(unit, count, len(units)).astype(np.int64), np.stack([best[lattice.last], gap], axis=1)


@cache
def load(model_file: str) -> PieceModel:
    """One model for all tasks that a Python worker runs."""
    return PieceModel(model_file)


def units(column: pa.Array) -> Words:
    """Each text, with a space put before it, cut before every space that follows another character and around
    every other white-space character."""
    text = column.cast(pa.large_string()).fill_null("")
    kind = pa.large_string()
    before = pc.if_else(pc.equal(text, pa.scalar("", kind)), pa.scalar("", kind), pa.scalar(" ", kind))
    data, offsets = text_bytes(pc.binary_join_element_wise(before, text, pa.scalar("", kind)))
    other = (data >= 9) & (data <= 13)
    begins = other.copy()
    begins[1:] |= other[:-1] | ((data[1:] == 32) & (data[:-1] != 32))
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))[: len(start)]
    return Words(data, start, end, range_codes(data, start, end), np.searchsorted(start, offsets))


def combine(model: PieceModel, words: Words, gaps: np.ndarray, first: int, last: int, n: int) -> list[tuple[float, dict[int, list[int]]]]:
    """The ``n`` best ways to segment units ``first`` to ``last`` together, as (loss against the best, ids of the
    units that aren't segmented in their best way). Only the n - 1 units with the smallest gaps can differ."""
    own = gaps[first:last]
    near = np.argsort(own, kind="stable")[: n - 1] if len(own) <= n else np.argpartition(own, n - 2)[: n - 1]
    ways = [(0.0, {})]
    for unit in sorted(int(u) for u in near if np.isfinite(own[u])):
        text = words.data[words.start[first + unit] : words.end[first + unit]].tobytes().decode()
        options = model.n_best(text, n)
        ways = sorted(
            ((loss + options[0][0] - score, {**changed, first + unit: ids} if k else changed) for loss, changed in ways for k, (score, ids) in enumerate(options)),
            key=lambda way: way[0],
        )[:n]
    return ways


def _encode(batches: Iterator[pa.RecordBatch], model_file: str, n: int) -> Iterator[pa.RecordBatch]:
    model = load(model_file)
    for batch in slices(batches):
        words = units(batch.column("text"))
        place = model.cache.places(words)
        count, figures = model.cache.count[place], model.cache.figures[place]
        ids = model.cache.ids[ranges(model.cache.first[place], count)]
        at = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])  # of each unit's first id
        scores = np.concatenate([[0], np.cumsum(figures[:, 0])])[words.first]
        parts, lengths, ranked, ways_of = [], [], [], []
        for first, last, score in zip(words.first[:-1], words.first[1:], np.diff(scores), strict=True):
            ways = combine(model, words, figures[:, 1], first, last, n) if n > 1 else [(0.0, {})]
            ways_of.append(len(ways))
            for loss, changed in ways:
                ranked.append(score - loss)
                done, size = at[first], 0
                for unit, own in changed.items():
                    parts += [ids[done : at[unit]], np.array(own, np.int32)]
                    size += at[unit] - done + len(own)
                    done = at[unit + 1]
                parts.append(ids[done : at[last]])
                lengths.append(size + at[last] - done)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(np.concatenate(parts)))
        ways = pa.StructArray.from_arrays([pa.array(ranked, pa.float64()), lists], ["score", "ids"])
        first = np.concatenate([[0], np.cumsum(ways_of)]).astype(np.int32)
        column = pa.ListArray.from_arrays(pa.array(first), ways)
        text = batch.column("text").cast(pa.large_string()).fill_null("")
        decodes = pc.equal(decode(model, lists.take(pa.array(first[:-1]))), text)
        yield pa.RecordBatch.from_arrays([*batch.columns, column, decodes], [*batch.schema.names, "segmentations", "decodes"])


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = 1) -> DataFrame:
    """``docs`` with ``segmentations``: the ``n_best`` best ones of each whole ``text``, the best first, as structs of
    ``score`` and ``ids``, and ``decodes``: whether the best one decodes to exactly the text. Columns that already have
    these names are replaced. A text with fewer segmentations has them all; a null or empty text has one without ids,
    which decodes to the empty text.
    """
    docs = docs.drop("segmentations", "decodes")
    added = DataType.fromDDL("segmentations array<struct<score:double,ids:array<int>>>, decodes boolean")
    schema = StructType([*docs.schema, *added])
    return docs.mapInArrow(lambda batches: _encode(batches, model_file, n_best), schema)


def decode(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """The text that each list of ids spells."""
    flat, lengths = ids.flatten().to_numpy(), ids.value_lengths().fill_null(0).to_numpy()
    count = model.spelled_count[flat]
    data = model.spelled[ranges(model.spelled_first[flat], count)]
    offsets = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(lengths)])]
    keep = np.ones(len(data), bool)
    keep[offsets[:-1][np.diff(offsets) > 0]] = False  # the space that encoding puts before a text
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep]))


def _decode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield pa.RecordBatch.from_arrays([*part.columns, decode(load(model_file), part.column("ids")).cast(pa.string())], [*part.schema.names, "decoded"])


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded``, which has a column ``ids``, with the text ``decoded`` from them; null ids decode to an empty text."""
    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema, StructField("decoded", StringType())])
    return encoded.mapInArrow(lambda batches: _decode(batches, model_file), schema)
