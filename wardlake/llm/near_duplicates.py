"""Near-duplicate documents by a Jaccard join over word n-grams.

Two sets with Jaccard similarity t share an n-gram among the first (1 - t) * size + 1 of each, in any order that both
follow. Here the order is rare first, by counts over all documents, so few sets meet. A pair that meets must also have
sizes, places of the shared n-gram and n-gram histograms that still allow the similarity (length, positional and
suffix filter). Then its whole sets are compared, once.

Groups of near copies are not compared pair by pair. First each document is compared with one pivot of those that
share its n-gram and size class. Then pairs that meet, but lie in different components of the links found, are
compared, until no such pair is left unseen. So every component is exact while a group of copies costs about one
comparison for each of them. Documents with equal sets are tied without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.words import mix, slices, split_words, window_codes
from wardlake.operators.components import components, store

COUNTERS = 1 << 20  # of the n-gram counts; n-grams that share a counter are only ordered less well
CHUNK = 1 << 14
COMPARED_AT_ONCE = 256
BINS = 32


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different runs of ``size`` words of each text as sorted hashes, all texts one after another, and the offset of
    each text. A text of fewer words has all of them as its one run."""
    words = split_words(column, lower=True)
    counts = words.counts
    runs, at = window_codes(words.code, size), np.arange(max(0, len(words.code) - size + 1))
    doc = words.doc[at]
    inside = at + size <= words.first[doc + 1]
    short = np.flatnonzero((counts > 0) & (counts < size))
    own = [int(mix(np.append(words.code[words.first[d] : words.first[d + 1]], np.uint64(counts[d])) * np.arange(3, 2 * counts[d] + 5, 2, dtype=np.uint64)).sum(dtype=np.uint64)) for d in short]
    doc, codes = np.concatenate([doc[inside], short]), np.concatenate([runs[inside], np.array(own, np.uint64)])
    order = np.lexsort((codes, doc))
    doc, codes = doc[order], codes[order]
    keep = np.ones(len(doc), bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (codes[1:] != codes[:-1])
    return codes[keep], np.searchsorted(doc[keep], np.arange(len(counts) + 1))


def _count(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    found = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches):
        codes, _ = shingle_sets(batch.column("text"), size)
        found += np.bincount((codes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
    parts = np.minimum(found, 2**31 - 1).astype(np.int32).reshape(-1, CHUNK)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["chunk", "found"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, chunk = np.zeros(CHUNK, np.int64), None
    for batch in batches:
        for found in batch.column("found"):
            total += np.frombuffer(found.as_buffer(), np.int32)
        chunk = batch.column("chunk")[:1]
    yield pa.RecordBatch.from_arrays([chunk, pa.array([np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()])], ["chunk", "found"])


def ngram_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents have the n-grams of each of a fixed number of counters."""
    schema = "chunk int, found binary"
    parts = docs.select("text").mapInArrow(partial(_count, size=size), schema).groupBy("chunk")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _add(batches)

    found = np.zeros((COUNTERS // CHUNK, CHUNK), np.int32)
    for row in parts.applyInArrow(add, schema).toArrow().to_pylist():
        found[row["chunk"]] = np.frombuffer(row["found"], np.int32)
    return found.ravel()


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _signatures(batches: Iterator[pa.RecordBatch], counts, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """For each text its set's size, hash, histogram and rare-first prefix. A set that the task has seen before has
    no prefix again."""
    seen, counts = set(), counts.value
    for batch in slices(batches):
        codes, first = shingle_sets(batch.column("text"), size)
        n, sums = np.diff(first), np.concatenate([[np.uint64(0)], np.cumsum(mix(codes ^ np.uint64(0x5BF03635)), dtype=np.uint64)])
        whole = mix((sums[first[1:]] - sums[first[:-1]]) ^ n.astype(np.uint64)).view(np.int64)
        doc = np.repeat(np.arange(len(n)), n)
        bins = np.bincount(doc * BINS + (codes >> np.uint64(59)).astype(np.int64), minlength=len(n) * BINS).astype(np.int32)
        order = np.lexsort((codes, counts[(codes & np.uint64(COUNTERS - 1)).astype(np.int64)], doc))
        prefixes = []
        for d, own in enumerate(whole.tolist()):
            new = n[d] and own not in seen
            seen.add(own)
            prefixes.append(codes[order[first[d] : first[d] + _prefix_length(int(n[d]), percent)]].view(np.int64) if new else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(whole), pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * BINS), pa.array(bins)), pa.array(prefixes, pa.list_(pa.int64()))],
            ["doc_id", "n", "whole", "bins", "prefix"],
        )


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter: what comes before the shared n-gram in both prefixes isn't shared."""
    need = f"{percent} * ({a}.n + {b}.n)"
    return F.expr(f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) and {100 + percent} * least({a}.n - {a}.place, {b}.n - {b}.place) >= {need}")


def _unseen_pairs(known: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents in different components that share a prefix n-gram and may link. The filters look at
    set sizes and places only, so they are applied to the different ones of each n-gram first; documents that they
    exclude never meet, however many share the n-gram."""
    kinds = known.groupBy("token", "n", "place").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    ways = kinds.alias("x").join(kinds.alias("y"), F.expr("x.token = y.token and x.low < y.high") & _may_link("x", "y", percent))
    ways = ways.select("x.token", *(F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "xy" for c in ("n", "place")))
    left, right = (known.select("token", "n", "place", "doc_id", "whole", "component").toDF("token", *(f"{c}_{side}" for c in ("n", "place", "doc", "whole", "component"))) for side in "xy")
    met = left.join(ways, ["token", "n_x", "place_x"]).join(right, ["token", "n_y", "place_y"])
    return met.filter("component_x < component_y and whole_x <> whole_y").select(F.col("doc_x").alias("a"), F.col("doc_y").alias("b")).distinct()


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between a group's pivot, which comes first, and its other documents."""
    pivot = None
    for batch in slices(batches):
        codes, first = shingle_sets(batch.column("text"), size)
        if pivot is None:
            pivot = codes[: first[1]]
        place = np.minimum(np.searchsorted(pivot, codes), len(pivot) - 1)
        shared = np.diff(np.concatenate([[0], np.cumsum(pivot[place] == codes)])[first])
        linked = 100 * shared >= percent * (len(pivot) + np.diff(first) - shared)
        yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("doc_id")], ["a", "b"]).filter(pa.array(linked))


def _linked(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough. Few documents are compared at once, so a pivot of many
    pairs goes to as many tasks as they need."""
    bins = sets.select("doc_id", "n", "bins")
    left, right = bins.toDF("a", "n_a", "bins_a"), bins.toDF("b", "n_b", "bins_b")
    apart = F.expr("aggregate(zip_with(bins_a, bins_b, (x, y) -> abs(x - y)), 0, (x, y) -> x + y)")
    pairs = pairs.distinct().join(left, "a").join(right, "b").filter((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b")
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).cast("int").alias("parts"))
    members = pairs.join(sizes, "a").select(F.col("b").alias("doc_id"), F.col("a").alias("pivot"), F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.lit(1).alias("role"))
    pivots = sizes.select(F.col("a").alias("doc_id"), F.col("a").alias("pivot"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("role"))
    texts = docs.select("doc_id", "text").join(members.union(pivots), "doc_id").select("pivot", "part", "role", "doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("role").combine_chunks()
        yield from _compare(iter(table.to_batches()), size, percent)

    return texts.groupBy("pivot", "part").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``size``-word runs have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (each id once; of rows that repeat an id, one is looked at) and ``text``. Returns one row
    per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, which is the
    document's own if it has none. A-Z count as a-z and words end at white space. A text of fewer words has them all
    as its one run; null texts and texts without words have none and are linked with nothing.
    """
    counts = docs.sparkSession.sparkContext.broadcast(ngram_counts(docs, size))
    kind = dict(docs.dtypes)["doc_id"]
    sets = store(
        docs.select("doc_id", "text").mapInArrow(partial(_signatures, counts=counts, size=size, percent=percent), f"doc_id {kind}, n long, whole long, bins array<int>, prefix array<long>"),
        "shingle-sets",
    )
    entries = sets.filter("prefix is not null").select("doc_id", "n", "whole", F.posexplode("prefix").alias("place", "token"))
    step = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent)) if percent < 100 else F.col("n")
    shared = entries.groupBy("token").agg(F.count("*").alias("met")).filter("met > 1").select("token")
    entries = store(entries.join(shared, "token").withColumn("step", step), "shared-ngrams")
    pivots = entries.groupBy("token", "step").agg(F.min(F.struct("doc_id", "n", "whole", "place")).alias("pivot"))
    alike = sets.filter("n > 0").groupBy("whole").agg(F.min("doc_id").alias("b"))
    same = sets.filter("n > 0").join(alike, "whole").filter("doc_id <> b").select("doc_id", "b")
    first = entries.alias("e").join(pivots, ["token", "step"]).filter("doc_id <> pivot.doc_id and whole <> pivot.whole").filter(_may_link("pivot", "e", percent)).select(F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b"))
    first = store(first.distinct(), "near-pairs")
    links = store(_linked(docs, sets, first, size, percent).union(same), "near-links")
    tied = components(links)
    known = entries.drop("step").join(tied, F.col("doc_id") == F.col("id"), "left").withColumn("component", F.coalesce("component", "doc_id")).drop("id")
    known = store(known, "shared-ngrams")
    compared = first.union(first.select("b", "a"))
    rest = store(_unseen_pairs(known, percent).join(compared, ["a", "b"], "left_anti"), "near-pairs")
    more = store(_linked(docs, sets, rest, size, percent), "near-links")
    if not more.isEmpty():
        tied = components(tied.union(more))
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(tied, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies (see ``near_duplicates``), the one of the smallest id, all
    columns as they were."""
    kept = near_duplicates(docs, size, percent).filter("component_id <=> doc_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
