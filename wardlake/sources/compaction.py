"""Compaction: frequent small loads leave a table in many tiny files, which are slow to list and to read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.sources.files import read_table
from wardlake.sources.versions import current_folder, switch_to, write_result

MB = 1 << 20
# Bytes of a well-sized file, the bytes below which a partition has one file at most, and those that no file exceeds.
TARGET, SMALL, MOST = 128 * MB, 32 * MB, 256 * MB
# Each partition value that is joined file by file makes the plan longer.
JOINED_VALUES = 50


def file_sizes(spark: SparkSession, folder: str, partition: str) -> DataFrame:
    """Number of files, bytes, small files and largest file per partition value, from file metadata only."""
    files = spark.read.format("binaryFile").load(folder)
    return files.groupBy(F.col(partition).cast("string").alias(partition)).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.count_if(F.col("length") < SMALL).alias("small"), F.max("length").alias("largest")
    )


def _join_files(spark: SparkSession, path: str, folder: str, sizes: list, schema: T.StructType, partition: str) -> str:
    """Write the rows in ``folder`` anew without a shuffle: each task reads some files of one partition value and writes them
    as one. Sizes come out even only if Spark can read the files in even lots."""
    rows = spark.read.schema(schema).parquet(folder)
    joined = [
        rows.where(F.col(partition).eqNullSafe(F.lit(row[partition]))).coalesce(max(1, round(row.bytes / TARGET)))
        for row in sizes
    ]
    return write_result(reduce(DataFrame.unionByName, joined), path, [partition])


def _rewrite(spark: SparkSession, path: str, folder: str, sizes: list, schema: T.StructType, partition: str) -> str:
    """Write the rows in ``folder`` anew, with as many files per partition value as its bytes call for. Each file is one
    task's. Rows are dealt by where they lie, so even equal rows spread evenly, and a repeated task gets the same ones."""
    pieces = [max(1, round(row.bytes / TARGET)) for row in sizes]
    place, count = F.lit(0), F.lit(1)
    for i, row in enumerate(sizes):
        here = F.col(partition).eqNullSafe(F.lit(row[partition]))
        place, count = F.when(here, sum(pieces[:i])).otherwise(place), F.when(here, pieces[i]).otherwise(count)
    rows = spark.read.schema(schema).parquet(folder)
    lot = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    dealt = rows.withColumn("_file", (place + F.pmod(lot, count)).cast("int")).repartitionById(sum(pieces), "_file")
    return write_result(dealt.drop("_file"), path, [partition])


def compact(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> DataFrame:
    """Rewrite the published table at ``path``, partitioned by ``partition``, in few well-sized files.

    The new files become the table's in one step once all of them are written; a run that stops before changes nothing.
    Files are joined as they are where that will do. Tiny files say little about the size of their rows together, so if the
    first attempt misses the sizes, a second one deals the rows out by the bytes that it took. Returns ``row_count``, ``files_before`` and ``files_after`` per partition value.
    """
    source = current_folder(spark, path)
    before = file_sizes(spark, source, partition)
    sizes = before.collect()
    if sizes:
        large = any(row.bytes > 2 * TARGET for row in sizes)  # else Spark would join all files in one task
        first = _join_files if large and len(sizes) <= JOINED_VALUES else _rewrite
        folder = first(spark, path, source, sizes, schema, partition)
        sizes = file_sizes(spark, f"{path}/{folder}", partition).collect()
        if any(row.largest > MOST or (row.files > 1 and row.small > 1) for row in sizes):
            folder = _rewrite(spark, path, source, sizes, schema, partition)
        switch_to(spark, path, folder)
    compacted = current_folder(spark, path)
    rows = read_table(spark, compacted, schema).groupBy(F.col(partition).cast("string").alias(partition)).agg(F.count(F.lit(1)).alias("row_count"))
    after = file_sizes(spark, compacted, partition)
    counted = rows.alias("r").join(before.alias("b"), F.col(f"r.{partition}").eqNullSafe(F.col(f"b.{partition}")))
    counted = counted.join(after.alias("a"), F.col(f"r.{partition}").eqNullSafe(F.col(f"a.{partition}")))
    return counted.select(f"r.{partition}", "row_count", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after"))
