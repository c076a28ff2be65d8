"""Streaming views of the disease-API landing log: latest counts per country and landings per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.operators.latest import latest_per_key
from wardlake.plans.disease import (
    explode_countries,
    history_candidates,
    merge_history,
    usable_landings,
)
from wardlake.functions.dates import hour_start
from wardlake.schemas import DISEASE_COUNTS, DISEASE_PAYLOADS
from wardlake.sources.versions import read_published
from wardlake.streaming.common import publish_each_batch, read_parquet_stream, run_available

LATEST = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType())]
    + [T.StructField(c, T.LongType()) for c in DISEASE_COUNTS]
)

STATUS_WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("landings", T.LongType()),
    ]
)


def latest_counts(
    spark: SparkSession,
    source: str,
    latest_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep one current row per country: the counts of the object fetched last (ties by larger landing id,
    then position). The aggregation state holds one row per country, so a late landing of an older response
    never replaces newer values, and a restart resumes from the checkpoint."""
    landed = read_parquet_stream(spark, source, DISEASE_PAYLOADS, max_files_per_trigger)
    rows = explode_countries(usable_landings(landed)).where(F.col("country").isNotNull())
    latest = latest_per_key(
        rows, ["country"], ["fetched_at", "landing_id", "position"], ["fetched_at", *DISEASE_COUNTS]
    )
    writer = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(latest_path))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return read_published(spark, latest_path, LATEST)


def status_windows(
    spark: SparkSession,
    source: str,
    windows_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landings per hour of fetch time and HTTP status. Every landing counts in its own hour, also when it
    lands late; the state holds one counter per hour and status."""
    landed = read_parquet_stream(spark, source, DISEASE_PAYLOADS, max_files_per_trigger)
    counts = landed.groupBy(hour_start("fetched_at").alias("window_start"), "http_status").agg(
        F.count(F.lit(1)).alias("landings")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(windows_path))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return read_published(spark, windows_path, STATUS_WINDOWS)


HISTORY = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landing_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
    + [T.StructField(c, T.LongType()) for c in DISEASE_COUNTS]
)


def history_upserts(
    spark: SparkSession,
    source: str,
    history_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the per-country daily history table at ``history_path`` from the landings under ``source``.

    Each (country, snapshot_date) keeps the version fetched last (ties by larger landing id, then position),
    so a late landing replaces a row only when it was fetched later. The state holds one row per country and
    day; each batch rewrites the table from it, and a restart resumes from the checkpoint, so reruns and
    restarts give the same table. Returns the history with its precedence columns."""
    landed = read_parquet_stream(spark, source, DISEASE_PAYLOADS, max_files_per_trigger)
    merged = merge_history(history_candidates(explode_countries(usable_landings(landed))))
    writer = (
        merged.writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(history_path))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return read_published(spark, history_path, HISTORY)
