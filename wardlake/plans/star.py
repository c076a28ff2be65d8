"""The star schema with integer keys, kept up to date by repeated loads.

Every dimension, NULL included, has one row and one key per value. A load adds the values that it hasn't seen before and
leaves all others alone, so facts of earlier loads stay valid and a repeated load changes nothing. Dimensions and facts are
published as a whole (see :mod:`wardlake.sources.versions`), so nobody reads a half-written one.

A value's key is its 63-bit hash unless another value has that key already. Admissions therefore get their keys where they
lie, without a join to each dimension; only the values whose key isn't their hash are looked up, and there are hardly any.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.operators.joins import broadcast_if_small, join_null_safe
from wardlake.schemas import SILVER
from wardlake.sources.files import materialize
from wardlake.sources.versions import publish, read_published

DIMENSIONS = {
    "patient": ("patient_name", "gender", "blood_type"),
    "doctor": ("doctor_name",),
    "hospital": ("hospital_name",),
    "condition": ("medical_condition",),
    "insurance": ("insurance_provider",),
    "date": ("admission_date",),
}
KEYS = tuple(f"{name}_key" for name in DIMENSIONS)
MEASURES = ("age", "age_group", "length_of_stay", "billing_amount")
FACTS = T.StructType([T.StructField(key, T.LongType()) for key in KEYS] + [SILVER[m] for m in MEASURES])


@dataclass
class StarSchema:
    """The dimensions by name, and the facts with their keys."""

    dimensions: dict[str, DataFrame]
    facts: DataFrame

    def joined(self) -> DataFrame:
        """Each fact with its keys and the values that they lead to."""
        rows = self.facts
        for name, dimension in self.dimensions.items():
            rows = rows.join(dimension, f"{name}_key")
        values = [column for columns in DIMENSIONS.values() for column in columns]
        return rows.select(*KEYS, *values, *MEASURES)


def hashed_key(columns: Sequence[str]) -> Column:
    """The key that the values of ``columns`` have unless it is taken. Hashing skips NULLs, so where they are is hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(nulls, *columns).bitwiseAND(F.lit((1 << 63) - 1))


def extend_dimension(silver: DataFrame, path: str, key: str, columns: Sequence[str]) -> DataFrame:
    """The dimension at ``path`` after adding the values of ``columns`` in ``silver`` that it doesn't have yet.

    New values that would share a key, with each other or with a known value, get negative keys below the smallest so far.
    """
    spark = silver.sparkSession
    schema = T.StructType([T.StructField(key, T.LongType()), *[SILVER[c] for c in columns]])
    known = read_published(spark, path, schema)
    new = join_null_safe(silver.select(*columns).distinct(), known, columns, "left_anti")
    added = materialize(new.select(hashed_key(columns).alias(key), *columns), "star-values")
    if not added.isEmpty():
        keys = known.select(key).unionByName(added.select(key))
        shared = keys.groupBy(key).count().where("count > 1").select(key)
        if not shared.isEmpty():
            last = known.agg(F.least(F.min(key), F.lit(0))).first()[0]
            apart = added.join(shared, key, "left_semi").select((last - 1 - F.monotonically_increasing_id()).alias(key), *columns)
            added = added.join(shared, key, "left_anti").unionByName(apart)
        publish(known.unionByName(added), path)
    return read_published(spark, path, schema)


def with_key(rows: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the key that ``dimension`` has for their ``columns``, all of which it must know."""
    others = dimension.where(F.col(key) != hashed_key(columns))
    if others.isEmpty():
        return rows.withColumn(key, hashed_key(columns))
    return join_null_safe(rows, broadcast_if_small(others), columns, "left").withColumn(key, F.coalesce(key, hashed_key(columns)))


def load_star_schema(silver: DataFrame, path: str) -> StarSchema:
    """Bring the dimensions under ``path`` up to date with ``silver`` and publish one fact for each of its rows."""
    spark = silver.sparkSession
    dimensions = {name: extend_dimension(silver, f"{path}/dim_{name}", f"{name}_key", columns) for name, columns in DIMENSIONS.items()}
    rows = silver
    for name, columns in DIMENSIONS.items():
        rows = with_key(rows, dimensions[name], f"{name}_key", columns)
    publish(rows.select(*FACTS.fieldNames()), f"{path}/facts")
    return StarSchema(dimensions, read_published(spark, f"{path}/facts", FACTS))
