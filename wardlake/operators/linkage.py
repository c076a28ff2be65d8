"""Linking admissions into likely patients when no patient id exists.

Rows with the same identifying attributes are linked when their birth years differ by at most the
tolerance, transitively; on one axis that makes each patient a maximal run of birth years with no gap wider
than the tolerance. Rows are first counted per (attributes, birth year), which bounds the rows per key by
the span of possible birth years, so a very common name never builds a large group in one task; the runs
are then found with a window over those counts (gaps and islands).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def year_groups(df: DataFrame, keys: Sequence[str], year: str, tolerance: int = 1) -> DataFrame:
    """Map every (``keys``, ``year``) present in ``df`` to its group: ``first_<year>`` identifies the chain of
    years (steps of at most ``tolerance``) it belongs to; ``_rows`` counts its rows."""
    per_year = df.groupBy(*keys, year).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*keys).orderBy(year)
    gap = F.col(year) - F.lag(year).over(w)
    starts = per_year.withColumn("_start", F.when(gap.isNull() | (gap > tolerance), 1).otherwise(0))
    grouped = starts.withColumn(
        "_group", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    first = F.min(year).over(Window.partitionBy(*keys, "_group"))
    return grouped.select(*keys, year, first.alias(f"first_{year}"), "_rows")


def link_by_year(
    df: DataFrame, keys: Sequence[str], year: str, tolerance: int = 1, count_as: str = "admissions"
) -> DataFrame:
    """Groups of rows per ``keys`` whose ``year`` values chain with steps of at most ``tolerance``.

    Returns ``keys``, ``first_<year>``, ``last_<year>`` and ``count_as``, the rows in the group.
    """
    groups = year_groups(df, keys, year, tolerance)
    return groups.groupBy(*keys, f"first_{year}").agg(
        F.max(year).alias(f"last_{year}"), F.sum("_rows").cast("bigint").alias(count_as)
    )


def birth_years(silver: DataFrame) -> DataFrame:
    """Silver with ``birth_year``, the admission year minus the age."""
    return silver.withColumn("birth_year", (F.year("admission_date") - F.col("age")).cast("int"))


PATIENT_KEYS = ("patient_name", "gender", "blood_type")


def link_patients(silver: DataFrame, tolerance: int = 1) -> DataFrame:
    """Likely patients: equal name, gender and blood type with birth years (admission year minus age)
    chaining within ``tolerance`` years."""
    born = birth_years(silver).select(*PATIENT_KEYS, "birth_year")
    return link_by_year(born, PATIENT_KEYS, "birth_year", tolerance)


def with_patient(silver: DataFrame, tolerance: int = 1) -> DataFrame:
    """Silver rows with ``first_birth_year``, which together with name, gender and blood type identifies the
    linked patient. The mapping has one row per (attributes, birth year), so the join does not multiply."""
    born = birth_years(silver)
    mapping = year_groups(born.select(*PATIENT_KEYS, "birth_year"), PATIENT_KEYS, "birth_year", tolerance)
    return born.join(mapping.drop("_rows"), [*PATIENT_KEYS, "birth_year"])
