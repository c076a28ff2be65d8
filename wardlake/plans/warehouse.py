"""The reporting views and star schema over silver, as DataFrame functions and as SQL views.

Dimensions are the distinct values of silver's columns, so joining silver to a dimension on a key only
removes rows whose key is NULL. The fact functions use that: instead of six joins they filter NULL keys,
and the defined fact view multiplies rows by counting patient profiles per name rather than joining them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import date_parts
from wardlake.plans.reports import HIGH_RISK_ABOVE, WARNING_ABOVE
from wardlake.schemas import SILVER

ADMISSION_COLUMNS = (
    "patient_name",
    "hospital_name",
    "medical_condition",
    "admission_date",
    "discharge_date",
    "length_of_stay",
    "billing_amount",
    "admission_type",
    "test_results",
    "insurance_provider",
    "admission_season",
)
PATIENT_PROFILE = ("patient_name", "age", "gender", "age_group", "blood_type", "length_of_stay")
FACT_COLUMNS = (
    "patient_name",
    "doctor_name",
    "hospital_name",
    "medical_condition",
    "insurance_provider",
    "admission_date",
    "billing_amount",
    "length_of_stay",
)
# Keys of the fact that can be NULL in silver; the other four never are.
_NULLABLE_FACT_KEYS = ("doctor_name", "hospital_name")


def vw_patients(silver: DataFrame) -> DataFrame:
    """Distinct patient profiles: name, age, gender, blood type, age group."""
    return silver.select("patient_name", "age", "gender", "blood_type", "age_group").distinct()


def vw_hospitals(silver: DataFrame) -> DataFrame:
    """Distinct (hospital, doctor) pairs; NULL counts as one value."""
    return silver.select("hospital_name", "doctor_name").distinct()


def vw_conditions(silver: DataFrame) -> DataFrame:
    """Distinct (condition, medication) pairs."""
    return silver.select("medical_condition", "medication_name").distinct()


def vw_admissions(silver: DataFrame) -> DataFrame:
    """Eleven visit columns of every silver row; repeated rows stay."""
    return silver.select(*ADMISSION_COLUMNS)


def dim_patient(silver: DataFrame) -> DataFrame:
    """Distinct patient profiles including length of stay, so a name is not a unique key."""
    return silver.select(*PATIENT_PROFILE).distinct()


def dim_doctor(silver: DataFrame) -> DataFrame:
    """Distinct doctor names, NULL included."""
    return silver.select("doctor_name").distinct()


def dim_hospital(silver: DataFrame) -> DataFrame:
    """Distinct hospital names, NULL included."""
    return silver.select("hospital_name").distinct()


def dim_condition(silver: DataFrame) -> DataFrame:
    """Distinct medical conditions."""
    return silver.select("medical_condition").distinct()


def dim_insurance(silver: DataFrame) -> DataFrame:
    """Distinct insurance providers."""
    return silver.select("insurance_provider").distinct()


def dim_date(silver: DataFrame) -> DataFrame:
    """Each observed admission date with its year, month and day of month; gaps are not filled."""
    dates = silver.select(F.col("admission_date").alias("full_date")).distinct()
    return dates.select("full_date", *date_parts("full_date"))


def fact_one_per_admission(silver: DataFrame) -> DataFrame:
    """The fact at its documented grain: one row per silver row that has all six dimension keys."""
    keys_present = F.col(_NULLABLE_FACT_KEYS[0]).isNotNull() & F.col(_NULLABLE_FACT_KEYS[1]).isNotNull()
    return silver.where(keys_present).select(*FACT_COLUMNS)


def profiles_per_name(patients: DataFrame) -> DataFrame:
    """Number of patient-dimension rows per name (``patient_name``, ``profiles``).

    The count is aggregated map-side per task, so a very common name adds one row per task to the shuffle.
    """
    return patients.groupBy("patient_name").agg(F.count(F.lit(1)).alias("profiles"))


def fact_admissions(silver: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """The fact view as defined: silver joined to all six dimensions on their keys.

    The patient dimension is joined on the name alone while it holds one row per profile, so every admission
    appears once per profile of its name; admissions with an unknown doctor or hospital drop out. The result
    is computed as the documented-grain fact joined to the profile count of each name (one row per name,
    so the join itself does not multiply and its hot names can be split by adaptive skew handling), then
    each row repeated that many times.
    """
    counts = profiles_per_name(patients if patients is not None else dim_patient(silver))
    joined = fact_one_per_admission(silver).join(counts, "patient_name")
    repeated = joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("profiles").cast("int"))))
    return repeated.select(*FACT_COLUMNS)


def fact_admissions_count(silver: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """Rows of :func:`fact_admissions` (``row_count``) without generating them: the sum, over admissions with all
    keys, of the profile count of their name."""
    counts = profiles_per_name(patients if patients is not None else dim_patient(silver))
    joined = fact_one_per_admission(silver).select("patient_name").join(counts, "patient_name")
    return joined.agg(F.coalesce(F.sum("profiles"), F.lit(0)).cast("bigint").alias("row_count"))


VIEW_NAMES = (
    "vw_patients",
    "vw_hospitals",
    "vw_conditions",
    "vw_admissions",
    "vw_early_warning",
    "vw_epidemic_tracking",
    "dim_patient",
    "dim_doctor",
    "dim_hospital",
    "dim_condition",
    "dim_insurance",
    "dim_date",
    "fact_admissions",
)

_FACT = ", ".join(FACT_COLUMNS)

# The catalog keeps views as SQL, so this states the functions above once more, over a table named silver.
VIEW_SQL = {
    "vw_patients": "SELECT DISTINCT patient_name, age, gender, blood_type, age_group FROM {silver}",
    "vw_hospitals": "SELECT DISTINCT hospital_name, doctor_name FROM {silver}",
    "vw_conditions": "SELECT DISTINCT medical_condition, medication_name FROM {silver}",
    "vw_admissions": f"SELECT {', '.join(ADMISSION_COLUMNS)} FROM {{silver}}",
    "vw_early_warning": f"""
        SELECT medical_condition, count(*) AS total_cases, avg(billing_amount) AS avg_cost, avg(length_of_stay) AS avg_stay,
               CASE WHEN count(*) > {HIGH_RISK_ABOVE} THEN 'High Risk' WHEN count(*) > {WARNING_ABOVE} THEN 'Warning'
                    ELSE 'Normal' END AS warning_level
        FROM {{silver}} GROUP BY medical_condition""",
    "vw_epidemic_tracking": """
        SELECT medical_condition, admission_season, count(*) AS cases_count, avg(length_of_stay) AS avg_stay
        FROM {silver} GROUP BY medical_condition, admission_season""",
    "dim_patient": f"SELECT DISTINCT {', '.join(PATIENT_PROFILE)} FROM {{silver}}",
    "dim_doctor": "SELECT DISTINCT doctor_name FROM {silver}",
    "dim_hospital": "SELECT DISTINCT hospital_name FROM {silver}",
    "dim_condition": "SELECT DISTINCT medical_condition FROM {silver}",
    "dim_insurance": "SELECT DISTINCT insurance_provider FROM {silver}",
    "dim_date": """
        SELECT DISTINCT admission_date AS full_date, year(admission_date) AS year, month(admission_date) AS month,
               day(admission_date) AS day
        FROM {silver}""",
    "fact_admissions": f"""
        SELECT {_FACT}
        FROM (SELECT * FROM {{silver}} WHERE doctor_name IS NOT NULL AND hospital_name IS NOT NULL)
        JOIN (SELECT patient_name, CAST(count(*) AS INT) AS profiles FROM {{database}}.dim_patient GROUP BY patient_name)
        USING (patient_name) LATERAL VIEW explode(array_repeat(true, profiles)) AS copy""",
}


def register_views(spark: SparkSession, silver_path: str, database: str = "default") -> list[str]:
    """Publish the silver table stored at ``silver_path`` and the thirteen views over it in the catalog's ``database``,
    where every session finds them by name, in any letter case.

    The view ``silver`` names the stored table. Publishing another table switches that view, and with it all others."""
    table = f"{database}.silver_{hashlib.sha256(silver_path.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, silver_path, "parquet", SILVER)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.silver AS SELECT {', '.join(SILVER.fieldNames())} FROM {table}")
    for name, select in VIEW_SQL.items():
        query = select.format(silver=f"{database}.silver", database=database)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession, names=VIEW_NAMES, database: str = "default") -> DataFrame:
    """One row per published view: ``view_name`` and the ``row_count`` it returns, from a single job. The fact
    view is counted from profile counts instead of generating its repeated rows."""

    def count(name: str) -> DataFrame:
        if name == "fact_admissions":
            return fact_admissions_count(spark.table(f"{database}.silver"), spark.table(f"{database}.dim_patient"))
        return spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))

    parts = [count(n).select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
