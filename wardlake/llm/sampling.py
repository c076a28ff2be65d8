"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each ``label`` at most, the same ones each time: those whose key has the smallest
    hashes. Labels are few; a label with fewer rows keeps all of them."""
    counts = F.broadcast(rows.groupBy(label).agg(F.count("*").alias("of_label")))
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS))
    return rows.join(counts, label).filter(place * F.col("of_label") < F.lit(float(most) * _STEPS)).drop("of_label")
