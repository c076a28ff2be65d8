"""Incremental cleaning of delivered admission records into silver, and running daily counts over it.

The stream applies the full profile with the date pattern fixed (a stream cannot probe data that has not
arrived). Duplicates are removed across the whole stream: each row's identity after name cleaning is a
SHA-256 digest of its canonical JSON, and the streaming deduplication state keeps one 32-byte key per
distinct row, not the rows themselves, on disk. The row rules run before the state, so rows the profile rejects never
enter it. The file sink commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.functions.bands import full_age_group, season
from wardlake.operators.cleaning import (
    drop_nulls,
    fill_defaults,
    filter_range,
    length_of_stay,
    normalize_names,
    parse_dates,
    rename_columns,
)
from wardlake.schemas import (
    AGE_RANGE,
    FILL_DEFAULTS,
    FULL_RENAMES,
    NAME_COLUMNS,
    RAW_ADMISSIONS,
    REQUIRED_COLUMNS,
    SILVER,
)
from wardlake.sources.files import read_table
from wardlake.sources.versions import read_published
from wardlake.streaming.common import publish_each_batch, read_parquet_stream, run_available, state_on_disk


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's canonical JSON: equal rows (NULLs equal, 0.0 and -0.0 equal) give equal digests."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        cols.append(c.alias(f.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256))


def clean_stream(raw: DataFrame, date_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """The full profile over a stream of raw records, deduplicating across the whole stream.

    The digest is taken after name cleaning and before any other change, as the batch profile deduplicates.
    The row rules (required columns, age, dates, stay) are deterministic functions of the row, so copies pass
    or fail them together; applying them before the deduplication gives the same rows while keeping rejected
    rows out of the state. Defaults are filled after it, so a NULL condition and its ``Unknown`` copy both stay.
    """
    df = normalize_names(rename_columns(raw, FULL_RENAMES), NAME_COLUMNS, trim=True)
    df = df.withColumn("_digest", row_digest(df))
    df = drop_nulls(df, REQUIRED_COLUMNS)
    df = filter_range(df, "age", *AGE_RANGE)
    df = parse_dates(df, ("admission_date", "discharge_date"), date_pattern)
    df = drop_nulls(df, ("admission_date", "discharge_date"))
    df = df.withColumn("length_of_stay", length_of_stay("admission_date", "discharge_date"))
    df = filter_range(df, "length_of_stay", 0, None)
    df = df.dropDuplicates(["_digest"]).drop("_digest")
    df = fill_defaults(df, FILL_DEFAULTS)
    df = df.withColumns({"age_group": full_age_group("age"), "admission_season": season("admission_date")})
    return df.select(*SILVER.fieldNames())


def ingest_admissions(
    spark: SparkSession,
    source: str,
    silver_path: str,
    checkpoint: str,
    date_pattern: str = "yyyy-MM-dd",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean everything delivered under ``source`` so far into the silver table at ``silver_path`` and return
    the table. Rerunning with the same checkpoint resumes where the last run stopped."""
    raw = read_parquet_stream(spark, source, RAW_ADMISSIONS, max_files_per_trigger)
    writer = (
        clean_stream(raw, date_pattern)
        .writeStream.format("parquet")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_available(writer, state_on_disk(spark))
    return read_table(spark, silver_path, SILVER)


DAILY_COUNTS = T.StructType(
    [
        T.StructField("admission_date", T.DateType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("admissions", T.LongType()),
    ]
)


def daily_counts(
    spark: SparkSession, silver_path: str, counts_path: str, checkpoint: str
) -> DataFrame:
    """Admissions per (admission_date, hospital_name) over the silver the ingest stream has committed.

    Late records add to the count of their own date; nothing is dropped for lateness. The running counts live
    in the aggregation state (one entry per date and hospital), and each batch rewrites the small result
    table, so a restart continues from the checkpoint without counting a row twice.
    """
    silver = spark.readStream.schema(SILVER).parquet(silver_path)
    counts = silver.groupBy("admission_date", "hospital_name").agg(F.count(F.lit(1)).alias("admissions"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(counts_path))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return read_published(spark, counts_path, DAILY_COUNTS)
