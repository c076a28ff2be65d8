"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.sources.versions import publish


_STATE_STORE = "spark.sql.streaming.stateStore."
# Memory is bounded for an executor, not for each partition. Counting the keys would look up each one once more.
_STATE_ON_DISK = {
    _STATE_STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STATE_STORE + "rocksdb.boundedMemoryUsage": "true",
    _STATE_STORE + "rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB on the executors' disks, for state that grows with the input.
    Spark's default store holds it all on the heap, at about 200 bytes a key.

    Settings that the session already has stay as they are, and a stream with a checkpoint keeps the store it began with.
    """
    added = {k: v for k, v in _STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _is_file(spark: SparkSession, path: str) -> bool:
    found = spark.read.format("binaryFile").load(path).inputFiles()
    return len(found) == 1 and urlsplit(unquote(found[0])).path == urlsplit(path).path


def read_parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing under ``path``, oldest first.

    ``path`` is normally a folder; a single file is streamed by watching its folder for that file name. Spark's own
    listing tells which it is, so it may lie on any file system.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, settings: AbstractContextManager = nullcontext()) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until everything landed so far is processed. A stream copies
    the session's settings when it starts, so ``settings`` are in force only until then."""
    with settings:
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def publish_each_batch(path: str):
    """``foreachBatch`` sink for complete-mode aggregations: each batch holds the whole current result, which replaces
    the one published at ``path``. A replayed batch publishes the same result again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, path)

    return write
