"""Export of the cleaned admissions as CSV and Parquet part files, verified by reading both back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.schemas import SILVER
from wardlake.sources.files import read_csv, read_table, write_csv, write_table


@dataclass
class Export:
    """The two copies as read back, and their row counts by format."""

    csv: DataFrame
    parquet: DataFrame
    counts: DataFrame


def export_cleaned(spark: SparkSession, silver: DataFrame, root: str) -> Export:
    """Write ``silver`` under ``root`` as ``healthcare_cleaned_csv`` (header, NULL as an empty field, text
    quoted so padding, tabs, commas, quotes and line breaks survive) and ``healthcare_cleaned_parquet``,
    each replacing earlier output, and read both back with silver's schema.

    ``silver`` should be a stored table (or checkpointed), since it is read once per copy.
    """
    csv_path, parquet_path = f"{root}/healthcare_cleaned_csv", f"{root}/healthcare_cleaned_parquet"
    write_csv(silver, csv_path)
    write_table(silver, parquet_path)
    csv_copy = read_csv(spark, csv_path, schema=SILVER, multi_line=True)
    parquet_copy = read_table(spark, parquet_path, SILVER)
    counts = csv_copy.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("csv").alias("format"), "row_count"
    ).unionByName(
        parquet_copy.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("parquet").alias("format"), "row_count"
        )
    )
    return Export(csv_copy, parquet_copy, counts)
