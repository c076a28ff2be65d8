"""Tables from the hospitals' own systems: inpatient stays, bed capacity, outpatient appointments and surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.schemas import APPOINTMENTS, BED_CAPACITY, HOSPITAL_STAYS, SURVEYS


def read_stays(spark: SparkSession, path: str) -> DataFrame:
    """Inpatient stays, one row per stay and hospital."""
    return spark.read.schema(HOSPITAL_STAYS).parquet(path)


def read_capacity(spark: SparkSession, path: str) -> DataFrame:
    """Changes of the number of beds that a hospital runs."""
    return spark.read.schema(BED_CAPACITY).parquet(path)


def read_appointments(spark: SparkSession, path: str) -> DataFrame:
    """Outpatient appointments."""
    return spark.read.schema(APPOINTMENTS).parquet(path)


def read_surveys(spark: SparkSession, path: str) -> DataFrame:
    """Satisfaction answers about kept appointments."""
    return spark.read.schema(SURVEYS).parquet(path)
