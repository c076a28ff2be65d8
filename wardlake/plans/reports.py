"""Early-warning and epidemic reports and the check queries run against the views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Warning tiers by all-time admissions: above the first bound "High Risk", above the second "Warning".
HIGH_RISK_ABOVE = 5000
WARNING_ABOVE = 2000


def vw_early_warning(
    silver: DataFrame, high: int = HIGH_RISK_ABOVE, warn: int = WARNING_ABOVE
) -> DataFrame:
    """Per condition: admissions, mean bill (NULL bills left out), mean stay and a strict warning tier."""
    agg = silver.groupBy("medical_condition").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.avg(F.col("billing_amount").cast("double")).alias("avg_cost"),
        F.avg(F.col("length_of_stay").cast("double")).alias("avg_stay"),
    )
    level = (
        F.when(F.col("total_cases") > high, "High Risk")
        .when(F.col("total_cases") > warn, "Warning")
        .otherwise("Normal")
    )
    return agg.withColumn("warning_level", level)


def early_warning_ranked(silver: DataFrame) -> DataFrame:
    """The early-warning report, most admitted condition first; ties by condition in code-point order."""
    return vw_early_warning(silver).orderBy(F.desc("total_cases"), F.asc("medical_condition"))


def vw_epidemic_tracking(silver: DataFrame) -> DataFrame:
    """Admissions and mean stay per condition and admission season, all years pooled."""
    return silver.groupBy("medical_condition", "admission_season").agg(
        F.count(F.lit(1)).alias("cases_count"),
        F.avg(F.col("length_of_stay").cast("double")).alias("avg_stay"),
    )


def common_conditions(admissions: DataFrame) -> DataFrame:
    """Admissions per condition, most frequent first (ties by condition), with no limit."""
    return (
        admissions.groupBy("medical_condition")
        .agg(F.count(F.lit(1)).alias("cases"))
        .orderBy(F.desc("cases"), F.asc("medical_condition"))
    )


def patient_count(patients: DataFrame) -> DataFrame:
    """Rows of the patients view: distinct profiles, not distinct names."""
    return patients.agg(F.count(F.lit(1)).alias("total_patients"))


def null_name_count(patients: DataFrame) -> DataFrame:
    """Patient profiles with a NULL name (an empty name is not NULL)."""
    return patients.where(F.col("patient_name").isNull()).agg(F.count(F.lit(1)).alias("null_names"))


def avg_cost(admissions: DataFrame) -> DataFrame:
    """Mean of the non-NULL bills; negative bills count, NULL when there is no bill."""
    return admissions.agg(F.avg(F.col("billing_amount").cast("double")).alias("avg_cost"))
