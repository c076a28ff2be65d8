"""Exact deduplication by merging sorted runs of text digests.

Each partition's rows form a run: one entry per distinct text with its best row and its count. Runs then meet in
binomial rounds. With fan-in k, a round sends each run's entries to k receivers by the next digit of their digest
range, and each receiver merges k runs. After log_k(runs) rounds every entry of a digest range is in one place,
while no round brings more than k entries of one text together, however many copies it has. An entry stands for
equal texts only if SHA-256 digest, length and a second 64-bit hash all agree, at every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.session import run_dir

#: Characters that don't count when texts are compared.
IGNORED = r"[\x20\x09-\x0D]+"
FAN_IN = 8


def _digests(docs: DataFrame) -> DataFrame:
    """One small row per document, stored once, so that run and row numbers can't change when a task is repeated."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spark = docs.sparkSession
    path = run_dir(spark, "text-digests")
    (
        docs.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, IGNORED, "").alias("t"))
        .select(
            "doc_id",
            "n_chars",
            F.unhex(F.sha2("t", 256)).alias("digest"),
            F.struct(F.length("t").alias("length"), F.xxhash64("t").alias("hash")).alias("check"),
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("run"),
        )
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def _merge(runs: DataFrame, width: int) -> DataFrame:
    """One round: receivers are numbered by the digits of the digest range fixed so far and the run digits left."""
    return (
        runs.withColumn("run", F.col("run") % width)
        .groupBy((F.floor(F.col("range") / width)).alias("digits"), "run", "range", "digest", "check")
        .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        .drop("digits")
    )


def duplicate_groups(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Each document's group of texts that are equal apart from white space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``keep_id`` (of the row that stays), ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space. The row with the longest original text stays, then the one with the smallest id. A null text counts as
    empty. If a row is repeated with its id, one of the repeats is kept. An empty table gives no rows.
    """
    digests = _digests(docs)
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    rounds = 1
    while fan_in**rounds < runs:
        rounds += 1
    ranges = fan_in**rounds
    best = F.struct((-F.col("n_chars")).alias("order"), "doc_id", "row")
    merged = digests.select(
        F.pmod(F.xxhash64("digest"), F.lit(ranges)).alias("range"), "run", "digest", "check", best.alias("best"), F.lit(1).cast("long").alias("size")
    )
    for level in range(1, rounds + 1):
        merged = _merge(merged, fan_in ** (rounds - level))
    groups = merged.select("digest", "check", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), F.col("size").alias("group_size"))
    return digests.join(groups, ["digest", "check"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts (see ``duplicate_groups``), all columns as they were.

    If a row is repeated with its id and text, one of the repeats stays.
    """
    kept = duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id"))
    unique = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    repeated = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return unique.dropDuplicates(["doc_id", "text"]) if repeated else unique
