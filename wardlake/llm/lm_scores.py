"""Log-likelihood of texts under a word model that can spell any word.

The probability of a word is shared between two ways to write it: whole, by its count in the training texts, and
spelled with the pieces of an existing subword vocabulary. The spelled part is marginal: all segmentations of the word
count, added up by a forward recursion over its piece lattice in log space. The vocabulary's scores weigh the pieces
at first; one expectation step over the corpus's different words fits these weights to how its words are built.
Absolute discounting frees the mass for spelling, as much as words seen once and twice suggest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.blocks import REQUEST, answers, in_blocks, requests, shard_bits, shard_limits
from wardlake.llm.lattice import Lattice, letter_bytes, portions
from wardlake.llm.pieces import SPACE, load
from wardlake.llm.words import slices, split_words
from wardlake.operators.components import store

HELD_WORDS = 400_000
PRIOR = 1000.0  # expected pieces that the vocabulary's own weights stand for
REPLY = np.dtype([("count", "<u4"), ("spelled", "<f4")])


def vocabulary_weights(model_file: str) -> np.ndarray:
    """Log-probabilities of all pieces. The scores of a merge vocabulary are negative ranks; a piece of rank r weighs
    1 / (r + 1), as word frequencies fall with their rank."""
    model = load(model_file)
    log = np.full(len(model.spelled_count), -math.log(1 - model.fallback))
    for piece, score in model.pieces.values():
        log[piece] = -math.log(1 - max(score, model.fallback))
    return log - np.log(np.exp(log).sum())


class Speller:
    """Marginal log-probability of words, written with a space before them, under independent pieces."""

    def __init__(self, model_file: str, weights: np.ndarray):
        self.model, self.weights = load(model_file), weights

    def _lattices(self, words: list[str]) -> Iterator[tuple[Lattice, np.ndarray]]:
        """Lattices of all words in portions, with the log-probability of each edge."""
        for part in portions([SPACE + word for word in words]):
            lattice = self.model.trie.lattice(part)
            weight, lone = self.weights[lattice.piece], lattice.piece < 0
            if lone.any():  # such a character is spelled by its bytes
                data, size = letter_bytes(lattice.letter[lone])
                weight[lone] = np.add.reduceat(self.weights[self.model.byte_ids][data], np.cumsum(size) - size)
            yield lattice, weight

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(lattice.log_sum(weight)[lattice.last] for lattice, weight in self._lattices(words))])

    def expect(self, words: list[str], expected: np.ndarray) -> None:
        """Add how often each piece is expected in the words, over all their segmentations."""
        for lattice, weight in self._lattices(words):
            whole = lattice.piece >= 0
            expected += np.bincount(lattice.piece[whole], lattice.shares(weight)[whole], len(expected))


def _count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Different words of a task's texts with their counts, packed for the shards."""
    keys, counts, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)

    def packed() -> pa.RecordBatch:
        limits = shard_limits(keys, bits)
        cut = [(s, slice(limits[s], limits[s + 1])) for s in np.flatnonzero(np.diff(limits))]
        rows = [{"shard": int(s), "keys": keys[x].tobytes(), "counts": counts[x].tobytes(), "words": " ".join(texts[x])} for s, x in cut]
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("words", pa.string())]))

    for batch in slices(batches):
        words = split_words(batch.column("text"), lower=True)
        new, at, n = np.unique(words.code, return_index=True, return_counts=True)
        place = np.searchsorted(keys, new)
        known = np.zeros(len(new), bool)
        known[place < len(keys)] = keys[place[place < len(keys)]] == new[place < len(keys)]
        counts[place[known]] += n[known]
        fresh = np.array([words.data[words.start[i] : words.end[i]].tobytes().decode() for i in at[~known]], object)
        keys, counts, texts = (np.insert(a, place[~known], b) for a, b in ((keys, new[~known]), (counts, n[~known]), (texts, fresh)))
        if len(keys) > HELD_WORDS:
            yield packed()
            keys, counts, texts = keys[:0], counts[:0], texts[:0]
    yield packed()


def _merge(table: pa.Table) -> pa.Table:
    """One row for a shard: its different words, their counts, and how many words have a count of one and two."""
    keys, at, of = np.unique(np.concatenate([np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")]), return_index=True, return_inverse=True)
    counts = np.bincount(of, np.concatenate([np.frombuffer(k.as_buffer(), np.int64) for k in table.column("counts")])).astype(np.int64)
    words = np.array([w for text in table.column("words").to_pylist() for w in text.split(" ")], object)[at]
    row = {"keys": keys.tobytes(), "counts": counts.tobytes(), "words": " ".join(words)}
    row |= {"tokens": int(counts.sum()), "types": len(keys), "once": int((counts == 1).sum()), "twice": int((counts == 2).sum())}
    return pa.Table.from_pylist([row]).add_column(0, "shard", table.column("shard")[:1])


def score_texts(docs: DataFrame, learn: Column, model_file: str) -> DataFrame:
    """Log10 probability of each whole text, by a model of the texts of the rows that ``learn`` selects.

    ``docs`` has ``doc_id`` and ``text``. Tokens are words, which end at white space and have A-Z lower-cased, and one
    end for each text. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (add-one smoothed word counts) and ``score``. A null text is empty and has its end
    only. Without training texts, all words are spelled.
    """
    blocks, bits = shard_bits(docs)
    docs = docs.select("doc_id", "text", learn.alias("learn"))
    counted = docs.filter("learn").select("text").mapInArrow(lambda b: _count(b, bits), "shard int, keys binary, counts binary, words string")
    words = store(counted.groupBy("shard").applyInArrow(_merge, "shard int, keys binary, counts binary, words string, tokens long, types long, once long, twice long"), "word-counts")
    tokens, types, once, twice = (x or 0 for x in words.agg(*(F.sum(c) for c in ("tokens", "types", "once", "twice"))).first())
    ends = docs.filter("learn").count()
    start = vocabulary_weights(model_file)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, expected = Speller(model_file, start), np.zeros(len(start))
        for text in (x for batch in batches for x in batch.column("words").to_pylist()):
            speller.expect(text.split(" "), expected)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(expected), pa.int32()), pa.array(expected[expected > 0])], ["piece", "expected"])

    expected = np.exp(start) * PRIOR
    for piece, more in words.select("words").repartition(1 << bits).mapInArrow(expect, "piece int, expected double").groupBy("piece").agg(F.sum("expected")).collect():
        expected[piece] += more  # one row per piece of the vocabulary
    weights = np.log(expected / expected.sum())

    train, distinct = tokens + ends, types + (ends > 0)
    discount = once / (once + 2 * twice) if once and twice else 0.5
    # The end counts once more than seen, so that the model is defined without training texts too.
    spell_share = math.log10(discount * max(distinct, 1) / (train + 1))
    base = lambda count: np.log10((count + 1) / (train + distinct + 1))

    def ask(table: pa.Table) -> pa.Table:
        return requests(table.column("block")[0].as_py(), np.unique(split_words(table.column("text").combine_chunks(), lower=True).code), bits)

    def answer(table: pa.Table, known: pa.Table) -> pa.Table:
        speller, reply, keys = Speller(model_file, weights), np.zeros(1, REPLY), np.zeros(0, np.uint64)
        if known.num_rows:
            keys, counts = (np.frombuffer(known.column(c)[0].as_buffer(), np.uint64) for c in ("keys", "counts"))
            reply = np.zeros(len(keys) + 1, REPLY)
            reply["count"][:-1] = np.minimum(counts, 2**32 - 1)
            reply["spelled"][:-1] = speller.log_probabilities(known.column("words")[0].as_py().split(" ")) / math.log(10)
        found = []
        for own in (np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")):
            place = np.searchsorted(keys, own)
            place[place < len(keys)] = np.where(keys[place[place < len(keys)]] == own[place < len(keys)], place[place < len(keys)], len(keys))
            found.append(reply[place].tobytes())
        return table.select(["block", "shard"]).append_column("answer", pa.array(found, pa.binary()))

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        own, speller = split_words(table.column("text").combine_chunks(), lower=True), Speller(model_file, weights)
        _, at, of = np.unique(own.code, return_index=True, return_inverse=True)
        reply = answers(replies, REPLY)
        count, spelled = reply["count"].astype(np.float64), reply["spelled"].astype(np.float64)
        new = count == 0
        spelled[new] = speller.log_probabilities([own.data[own.start[i] : own.end[i]].tobytes().decode() for i in at[new]]) / math.log(10)
        whole = np.log10(np.maximum(count - discount, 1e-300) / (train + 1))
        chance = np.logaddexp(whole * math.log(10), (spell_share + spelled) * math.log(10)) / math.log(10)
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[of])])[own.first])
        columns = {
            "doc_id": table.column("doc_id"),
            "n_tokens": pa.array(own.counts + 1, pa.int64()),
            "n_known": pa.array((sums(count > 0) + (ends > 0)).astype(np.int64)),
            "train_tokens": pa.array([train] * table.num_rows, pa.int64()),
            "base_score": pa.array(sums(base(count)) + base(ends)),
            "score": pa.array(sums(chance) + math.log10((ends + 1 - discount) / (train + 1))),
        }
        return pa.table(columns)

    placed = in_blocks(docs, blocks)
    asked = placed.groupBy("block").applyInArrow(ask, REQUEST)
    found = asked.groupBy("shard").cogroup(words.select("shard", "keys", "counts", "words").groupBy("shard")).applyInArrow(answer, "block long, shard int, answer binary")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return placed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, schema)
