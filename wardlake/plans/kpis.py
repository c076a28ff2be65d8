"""Dashboard measures and KPI breakdowns over silver.

Each measure is an aggregate column, so it can be computed overall or under any grouping (``by``). Shares
divide a group's count by a total taken over the already aggregated groups: a scalar subquery for the overall
total, a window partitioned by the grouping for totals within a group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.operators.joins import broadcast_if_small
from wardlake.operators.linkage import PATIENT_KEYS, link_patients, with_patient
from wardlake.operators.occupancy import nightly_occupancy, peak_occupancy
from wardlake.operators.quantiles import approx_quantiles, exact_quantiles


# Measures as aggregate columns.
def total_admissions_col() -> Column:
    return F.count(F.lit(1))


def total_revenue_col() -> Column:
    """Sum of the non-NULL bills, negatives and outliers included; NULL when there is none."""
    return F.sum(F.col("billing_amount").cast("double"))


def avg_los_col() -> Column:
    return F.avg(F.col("length_of_stay").cast("double"))


def avg_billing_col() -> Column:
    """Revenue per admission: admissions without a bill count in the divisor."""
    return F.try_divide(total_revenue_col(), F.count(F.lit(1)).cast("double"))


def unique_hospitals_col() -> Column:
    return F.count_distinct(F.col("hospital_name"))


def unique_patients_col() -> Column:
    return F.count_distinct(F.col("patient_name"))


def _measure(silver: DataFrame, col: Column, name: str, by: Sequence[str]) -> DataFrame:
    return silver.groupBy(*by).agg(col.alias(name)) if by else silver.agg(col.alias(name))


def total_admissions(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _measure(silver, total_admissions_col(), "total_admissions", by)


def total_revenue(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _measure(silver, total_revenue_col(), "total_revenue", by)


def avg_los(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _measure(silver, avg_los_col(), "avg_los", by)


def avg_billing(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _measure(silver, avg_billing_col(), "avg_billing", by)


def unique_hospitals(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _measure(silver, unique_hospitals_col(), "unique_hospitals", by)


def unique_patients(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _measure(silver, unique_patients_col(), "unique_patients", by)


def executive_overview(silver: DataFrame) -> DataFrame:
    """All six headline measures in one row, from one aggregation."""
    return silver.agg(
        total_admissions_col().alias("total_admissions"),
        total_revenue_col().alias("total_revenue"),
        avg_los_col().alias("avg_los"),
        avg_billing_col().alias("avg_billing"),
        unique_hospitals_col().alias("unique_hospitals"),
        unique_patients_col().alias("unique_patients"),
    )


def _with_share(counts: DataFrame, count_col: str, share_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``count / total`` over the aggregated groups. The overall total is a scalar subquery (a global
    aggregate of per-task partial sums); a total ``within`` keys is a window partitioned by those keys."""
    if within:
        total = F.sum(count_col).over(Window.partitionBy(*within))
    else:
        total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.col(count_col).cast("double") / total)


def admissions_trend(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Admissions per calendar month (first day of the month); months without admissions are absent."""
    return silver.groupBy(*by, month_start("admission_date").alias("month")).agg(
        total_admissions_col().alias("admissions")
    )


def disease_trends(silver: DataFrame) -> DataFrame:
    """Admissions per condition and calendar month."""
    return silver.groupBy("medical_condition", month_start("admission_date").alias("month")).agg(
        total_admissions_col().alias("cases")
    )


def top_hospitals(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` named hospitals with most admissions, ties by name, ranked 1 to ``n``.

    Each task keeps only its best ``n`` groups before they are merged, so the ranking window sees ``n`` rows.
    """
    order = [F.desc("admissions"), F.asc("hospital_name")]
    counts = (
        silver.where(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name")
        .agg(total_admissions_col().alias("admissions"))
    )
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "hospital_name", "admissions")


def insurance_mix(silver: DataFrame) -> DataFrame:
    """Admissions, revenue and share of all admissions per insurance provider."""
    counts = silver.groupBy("insurance_provider").agg(
        total_admissions_col().alias("admissions"), total_revenue_col().alias("revenue")
    )
    return _with_share(counts, "admissions", "share")


def age_gender_mix(silver: DataFrame) -> DataFrame:
    """Admissions and share of all admissions per age group and (exact) gender."""
    counts = silver.groupBy("age_group", "gender").agg(total_admissions_col().alias("admissions"))
    return _with_share(counts, "admissions", "share")


def seasonal_condition_share(silver: DataFrame) -> DataFrame:
    """Admissions per season and condition and their share of the season's admissions, years pooled."""
    counts = silver.groupBy("admission_season", "medical_condition").agg(
        total_admissions_col().alias("cases")
    )
    return _with_share(counts, "cases", "share_of_season", within=("admission_season",))


def treatment_outcomes(silver: DataFrame) -> DataFrame:
    """Admissions per condition, medication and test result."""
    return silver.groupBy("medical_condition", "medication_name", "test_results").agg(
        total_admissions_col().alias("admissions")
    )


def los_histogram(silver: DataFrame) -> DataFrame:
    """Admissions per condition and whole number of days stayed."""
    return silver.groupBy("medical_condition", "length_of_stay").agg(
        total_admissions_col().alias("admissions")
    )


def condition_cost_by_insurer(silver: DataFrame) -> DataFrame:
    """Admissions, mean bill and mean stay per condition and insurance provider."""
    return silver.groupBy("medical_condition", "insurance_provider").agg(
        total_admissions_col().alias("admissions"),
        F.avg(F.col("billing_amount").cast("double")).alias("avg_cost"),
        avg_los_col().alias("avg_los"),
    )


def doctor_patient_ratio(silver: DataFrame) -> DataFrame:
    """Distinct doctors over distinct patient names per named hospital.

    Distinct counts are planned as an aggregation on (hospital, name) first, so one busy hospital is spread
    over many tasks before its final count.
    """
    agg = (
        silver.where(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name")
        .agg(
            F.count_distinct("doctor_name").alias("doctors"),
            unique_patients_col().alias("patients"),
        )
    )
    return agg.withColumn("ratio", F.try_divide(F.col("doctors").cast("double"), F.col("patients")))


def hospital_scorecard(silver: DataFrame) -> DataFrame:
    """Volume, revenue, stay, billing and staffing measures per named hospital."""
    agg = (
        silver.where(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name")
        .agg(
            total_admissions_col().alias("admissions"),
            total_revenue_col().alias("revenue"),
            avg_los_col().alias("avg_los"),
            F.count_distinct("doctor_name").alias("doctors"),
            unique_patients_col().alias("patients"),
        )
    )
    return agg.select(
        "hospital_name",
        "admissions",
        "revenue",
        "avg_los",
        F.try_divide(F.col("revenue"), F.col("admissions").cast("double")).alias("avg_billing"),
        "doctors",
        "patients",
        F.try_divide(F.col("doctors").cast("double"), F.col("patients")).alias("doctor_patient_ratio"),
    )


def monthly_hospital_kpis(silver: DataFrame) -> DataFrame:
    """Admissions, revenue, mean stay and revenue per admission per hospital (NULL is its own group) and
    calendar month."""
    agg = silver.groupBy("hospital_name", month_start("admission_date").alias("month")).agg(
        total_admissions_col().alias("admissions"),
        total_revenue_col().alias("revenue"),
        avg_los_col().alias("avg_los"),
    )
    return agg.withColumn(
        "avg_billing", F.try_divide(F.col("revenue"), F.col("admissions").cast("double"))
    )


def bed_census(silver: DataFrame) -> DataFrame:
    """Occupied beds per named hospital and night (admission night up to, not including, discharge night)."""
    census = nightly_occupancy(silver, "hospital_name", "admission_date", "discharge_date")
    return census.select("hospital_name", "night", "occupied")


def bed_census_peak(silver: DataFrame) -> DataFrame:
    """Per hospital with an occupied night: the highest nightly count and the first night it occurred."""
    return peak_occupancy(silver, "hospital_name", "admission_date", "discharge_date")


def data_freshness(silver: DataFrame, as_of: dt.date | str = dt.date(2025, 1, 1)) -> DataFrame:
    """The latest admission date and its age in days at ``as_of`` (negative if ``as_of`` is earlier)."""
    as_of_date = F.lit(as_of).cast("date")
    latest = silver.agg(F.max("admission_date").alias("latest_admission"))
    return latest.withColumn("days_stale", F.datediff(as_of_date, F.col("latest_admission")))


def stay_quantiles(silver: DataFrame) -> DataFrame:
    """Median and 90th percentile stay per condition, exact (stays are whole days from a short range)."""
    return exact_quantiles(
        silver,
        ["medical_condition"],
        "length_of_stay",
        {"p50_stay": 0.5, "p90_stay": 0.9},
        count_as="admissions",
    )


def billing_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile bill per insurance provider (rank error at most n/accuracy)."""
    return approx_quantiles(
        silver,
        ["insurance_provider"],
        "billing_amount",
        {"p50_billing": 0.5, "p95_billing": 0.95},
        count_as="billed",
        accuracy=accuracy,
    )


def approx_unique_patients(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per named hospital: exact admissions and a HyperLogLog estimate of distinct patient names.

    The sketch merges map-side, so refreshing it over the whole history costs one scan and a shuffle of
    one small sketch per task and hospital.
    """
    return (
        silver.where(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name")
        .agg(
            total_admissions_col().alias("admissions"),
            F.approx_count_distinct("patient_name", rsd).cast("double").alias("patients_estimate"),
        )
    )


def patient_linkage(silver: DataFrame, tolerance: int = 1) -> DataFrame:
    """Likely patients: same name, gender and blood type with birth years chaining within ``tolerance``."""
    return link_patients(silver, tolerance).select(
        "patient_name", "gender", "blood_type", "first_birth_year", "last_birth_year", "admissions"
    )


def readmissions(silver: DataFrame, within_days: int = 30, tolerance: int = 1) -> DataFrame:
    """Readmissions per named hospital: an admission is a readmission when the same linked patient (see
    :func:`patient_linkage`) was admitted on an earlier day and discharged at most ``within_days`` days before
    this admission (on or before its day).

    Each stay gives two events: its admission, and its end, on the first day on which a new admission would follow
    it. They are summed up by patient, day and hospital, and the latest discharge so far tells whether an admission
    is a readmission. Work per patient is bounded by days, never by pairs of admissions.
    """
    linked = with_patient(silver, tolerance)
    patient = [*PATIENT_KEYS, "first_birth_year"]
    admission = F.struct(F.col("admission_date").alias("day"), "hospital_name", F.lit(1).alias("admitted"), F.lit(None).cast("date").alias("discharged"))
    end = F.struct(
        F.greatest("discharge_date", F.date_add("admission_date", 1)).alias("day"),
        F.lit(None).cast("string").alias("hospital_name"),
        F.lit(0).alias("admitted"),
        F.col("discharge_date").alias("discharged"),
    )
    days = linked.select(*patient, F.inline(F.array(admission, end))).groupBy(*patient, "day", "hospital_name").agg(
        F.sum("admitted").alias("admitted"), F.max("discharged").alias("discharged")
    )
    so_far = Window.partitionBy(*patient).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = days.withColumn("last_discharge", F.max("discharged").over(so_far)).where(F.col("hospital_name").isNotNull())
    readmitted = F.col("last_discharge") >= F.date_sub("day", within_days)
    agg = flagged.groupBy("hospital_name").agg(
        F.sum("admitted").alias("admissions"), F.coalesce(F.sum(F.when(readmitted, F.col("admitted"))), F.lit(0)).cast("bigint").alias("readmissions")
    )
    return agg.withColumn("readmission_rate", F.col("readmissions") / F.col("admissions"))


def length_of_stay_outliers(silver: DataFrame, q: float = 0.99) -> DataFrame:
    """Stays for case review, per named hospital: ``admissions``, ``long_stays`` (stays longer than the exact
    ``q`` quantile of their condition's stays, the day at rank ceil(q n)) and their ``long_stay_share``.

    Condition cut-offs come from the per-day histogram (one row per condition) and are broadcast after a
    row-count check."""
    cutoffs = exact_quantiles(silver, ["medical_condition"], "length_of_stay", {"_cutoff": q}, count_as="_n")
    flagged = silver.where(F.col("hospital_name").isNotNull()).join(
        broadcast_if_small(cutoffs.select("medical_condition", "_cutoff")), "medical_condition", "left"
    )
    agg = flagged.groupBy("hospital_name").agg(
        total_admissions_col().alias("admissions"),
        F.count_if(F.col("length_of_stay") > F.col("_cutoff")).alias("long_stays"),
    )
    return agg.withColumn("long_stay_share", F.col("long_stays") / F.col("admissions"))
