"""Blocks of documents that look up what the rest of the corpus has, by packed arrays of hashes.

Rows for each word or window of a corpus would be many times its size. Instead, a block of documents packs its
different hashes into one array for each shard of the hash range, a shard answers all blocks in arrays of the same
order, and the answers meet the block's documents again. A hash comes from a block once, however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20  # of text for each shard
REQUEST = "block long, shard int, keys binary"


def shard_bits(docs: DataFrame) -> tuple[int, int]:
    """The number of blocks for all texts, and the number of leading bits of a hash that name its shard."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // BLOCK_BYTES + 1, min(20, max(0, (total // SHARD_BYTES).bit_length()))


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    return docs.select("doc_id", "text", F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.lit(blocks)).alias("block"))


def shard_limits(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each shard's part of the sorted ``keys`` begins, and the end."""
    return np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1)) if bits else np.array([0, len(keys)])


def requests(block: int, keys: np.ndarray, bits: int) -> pa.Table:
    """A block's sorted different hashes, a row for each shard that has some."""
    limits = shard_limits(keys, bits)
    shards = np.flatnonzero(np.diff(limits))
    parts = [keys[limits[s] : limits[s + 1]].tobytes() for s in shards]
    return pa.table({"block": pa.array([block] * len(shards), pa.int64()), "shard": pa.array(shards, pa.int32()), "keys": pa.array(parts, pa.binary())})


def answers(table: pa.Table, kind: str) -> np.ndarray:
    """The shards' answers to a block's requests, in the order of its hashes."""
    parts = table.sort_by("shard").column("answer").to_pylist()
    return np.frombuffer(b"".join(parts), kind)
