"""De-identified admissions for researchers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import join_null_safe

TRAITS = ("age_group", "gender", "admission_year", "admission_month", "hospital_name")
# The steps of a release, and from which step on a trait is withheld.
STEPS = range(3)
WITHHELD_FROM = {"hospital_name": 1, "admission_month": 2}


def _shown(step: int) -> list[str]:
    return [trait for trait in TRAITS if step < WITHHELD_FROM.get(trait, len(STEPS))]


def research_extract(silver: DataFrame, patients: int = 10) -> DataFrame:
    """Admissions without names or exact dates, in which every combination of traits fits ``patients`` patient names or more.

    Rows whose five traits are common enough are released as they are. The hospital is withheld from all others; those
    still too rare lose the month of admission too, and what is too rare even then isn't released. At each step only the
    rows left over count, so nobody can subtract one release from another.

    The decision is made on the distinct names of each combination, once for all of its rows.
    """
    rows = silver.withColumns({"admission_year": F.year("admission_date"), "admission_month": F.month("admission_date")})
    left = rows.select(*TRAITS, "patient_name").distinct()
    decisions = []
    for step in STEPS:
        names = left.groupBy(*_shown(step)).agg(F.count_distinct("patient_name").alias("names"))
        common = names.where(F.col("names") >= patients).drop("names")
        decisions.append(join_null_safe(left, common, _shown(step), "left_semi").select(*TRAITS, F.lit(step).alias("step")).distinct())
        left = join_null_safe(left, common, _shown(step), "left_anti")
    released = join_null_safe(rows, reduce(DataFrame.unionByName, decisions), TRAITS)
    traits = [F.when(F.col("step") < WITHHELD_FROM.get(t, len(STEPS)), F.col(t)).alias(t) for t in TRAITS]
    return released.select(*traits, "medical_condition", "length_of_stay", "test_results")
