"""Token ids of a corpus as flat binary files, for training jobs that memory-map them.

Each partition of documents, in ascending id order, becomes one shard of three files:

- ``<shard>.tokens``: the ids of all its documents one after another, unsigned, little-endian, 16 bits each if the
  vocabulary allows it and else 32;
- ``<shard>.offsets``: for each document and the shard's end, the number of ids before it in the shard, 64 bits;
- ``<shard>.docs``: the document ids, 64 bits.

A manifest lists the finished shards in order. The number of ids before a shard, its base, is the prefix sum of the
shards' sizes, so base plus offset is a document's place in the whole corpus. A task that is repeated writes files
of new names, and the manifest names those of one successful run only.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.words import WordCache, ranges, slices, split_words
from wardlake.session import run_dir


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that a text's ids are those of its words in order."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bits = 16 if self.tokenizer.get_vocab_size() <= 1 << 16 else 32
        self.cache = WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64), np.zeros((len(words), 0))

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after another, each row closed by ``end_id``, and the number of ids of each row."""
        words = split_words(column)
        place = self.cache.places(words)
        count = self.cache.count[place]
        ids = self.cache.ids[ranges(self.cache.first[place], count)]
        after = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])[words.first]
        return np.insert(ids, after[1:], end_id), np.diff(after) + 1


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_file)


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    files, path = FileSystem.from_uri(folder)
    encoder, name, total = _encoder(tokenizer_file), uuid.uuid4().hex, 0
    docs, offsets = [], [np.zeros(1, np.int64)]
    with files.open_output_stream(f"{path}/{name}.tokens", compression=None) as out:
        for batch in slices(batches):
            ids, counts = encoder.encode(batch.column("text"), end_id)
            out.write(ids.astype(f"<u{encoder.bits // 8}").tobytes())
            docs.append(batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8"))
            offsets.append(total + np.cumsum(counts))
            total += len(ids)
    if docs:
        for kind, parts in (("docs", docs), ("offsets", offsets)):
            with files.open_output_stream(f"{path}/{name}.{kind}", compression=None) as out:
                out.write(np.concatenate(parts).astype("<i8").tobytes())
        values = {"part": TaskContext.get().partitionId(), "shard": name, "bits": encoder.bits, "n_docs": sum(map(len, docs)), "n_tokens": total}
        yield pa.RecordBatch.from_pylist([values], schema=pa.schema([("part", pa.int64()), ("shard", pa.string()), ("bits", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) as token files into ``folder`` and return the manifest, which is also
    stored there as ``manifest``: ``part`` (order of the shards), ``shard``, ``bits``, ``n_docs``, ``n_tokens`` and
    ``base`` (ids in all shards before).

    ``folder`` is a URI that every executor can write to. The tokenizer must drop white space. A null text is
    empty and has the end id only; a special token written out in a text becomes that token, as the tokenizer has it.
    Rows that repeat an id are written one after another. An empty table gives an empty manifest.
    """
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        lambda batches: _write_shard(batches, folder, tokenizer_file, end_id), "part long, shard string, bits int, n_docs long, n_tokens long"
    ).write.parquet(f"{folder}/shards")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards = docs.sparkSession.read.parquet(f"{folder}/shards")  # one row per shard
    shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def _map(files: FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers: memory-mapped from a mounted folder, read from any other store."""
    if isinstance(files, LocalFileSystem):
        return np.memmap(path, kind, "r") if files.get_file_info(path).size else np.zeros(0, kind)
    with files.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    import zlib

    files, path = FileSystem.from_uri(folder)
    for row in (r for b in batches for r in b.to_pylist()):
        tokens, offsets, docs = (_map(files, f"{path}/{row['shard']}.{k}", t) for k, t in (("tokens", f"<u{row['bits'] // 8}"), ("offsets", "<i8"), ("docs", "<i8")))
        for at in range(0, len(docs), 10_000):
            own = offsets[at : at + 10_001]
            sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(own[:-1], own[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (docs[at : at + 10_000], row["base"] + own[:-1], np.diff(own), sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """What the files hold of each document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit integers). One task reads one shard."""
    last = manifest.agg(F.max("part")).first()[0]
    shards = manifest if last is None else manifest.repartitionById(last + 1, F.col("part").cast("int"))
    return shards.mapInArrow(lambda batches: _read_shards(batches, folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files under the cluster's shared folder, as a URI."""
    path = run_dir(docs.sparkSession, "token-files")
    return path if ":" in path.split("/")[0] else f"file://{path}"
