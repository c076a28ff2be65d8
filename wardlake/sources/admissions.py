"""The raw hospital-admissions export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.operators.cleaning import underscore_columns
from wardlake.schemas import RAW_ADMISSIONS
from wardlake.sources.files import read_csv

# Numbers as people write them; a cast alone would also take texts such as NaN, Infinity or 12f.
_WHOLE_NUMBER = r"\A\s*[+-]?[0-9]+\s*\z"
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def standardize_headers(df: DataFrame) -> DataFrame:
    """Trim column names, turn their spaces into ``_`` and lower-case them (``Blood Type`` -> ``blood_type``)."""
    named = underscore_columns(df.toDF(*[c.strip() for c in df.columns]))
    return named.toDF(*[c.lower() for c in named.columns])


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.nullif(text, F.lit(""))
    pattern = _WHOLE_NUMBER if isinstance(kind, T.IntegerType) else _NUMBER
    return F.when(text.rlike(pattern), text.try_cast(kind))


def read_admissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw admissions export with its declared schema (no inference pass).

    ``fmt`` is ``parquet`` for landed tables or ``csv`` for the export as delivered, whose headers
    (``Date of Admission`` ...) are standardized to the table's column names. In a CSV an empty field is NULL, as is a
    number that can't be read. Quoted values may hold line breaks, so one task reads each file: deliver a large export
    as many files.
    """
    if fmt == "csv":
        df = standardize_headers(read_csv(spark, path, multi_line=True))
        return df.select(*[_typed(df[f.name], f.dataType).alias(f.name) for f in RAW_ADMISSIONS.fields])
    return spark.read.schema(RAW_ADMISSIONS).parquet(path)
