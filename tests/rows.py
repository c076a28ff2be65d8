"""Small hand-made admission rows for unit tests. All names and values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.schemas import RAW_ADMISSIONS

_DEFAULT = {
    "name": "Ana Lind",
    "age": 40,
    "gender": "Female",
    "blood_type": "A+",
    "medical_condition": "Asthma",
    "date_of_admission": "2024-01-05",
    "doctor": "Dr. Tiv Orran",
    "hospital": "North Clinic",
    "insurance_provider": "Halcyra Care",
    "billing_amount": 100.0,
    "room_number": 101,
    "admission_type": "Urgent",
    "discharge_date": "2024-01-08",
    "medication": "Ibuprofen",
    "test_results": "Normal",
}


def raw_row(**overrides) -> tuple:
    row = dict(_DEFAULT)
    row.update(overrides)
    return tuple(row[f.name] for f in RAW_ADMISSIONS.fields)


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_ADMISSIONS)
