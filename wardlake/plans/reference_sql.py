"""DuckDB reference SQL for the published queries.

Each query's SQL lives in ``sql/<query>.sql`` and is written for DuckDB over the raw tables registered as
views under their table names. Queries over silver refer to a relation named ``silver`` and queries over
the flattened disease responses to ``snapshots``; :func:`reference_sql` prefixes those as common table
expressions. The test suite compares each Spark query with its reference.
"""

from __future__ import annotations

from importlib import resources

# Queries whose result is fixed by the raw tables and can be stated in SQL.
_SILVER_BASED = (
    "silver_full_load", "vw_patients", "vw_hospitals", "vw_conditions", "vw_admissions", "vw_early_warning",
    "vw_epidemic_tracking", "early_warning_ranked", "common_conditions", "patient_count", "null_name_count",
    "avg_cost", "dim_patient", "dim_doctor", "dim_hospital", "dim_condition", "dim_insurance", "dim_date",
    "fact_admissions", "fact_one_per_admission", "warehouse_views_publish", "cleaned_export",
    "kpi_total_admissions", "kpi_total_revenue", "kpi_avg_los", "kpi_avg_billing", "kpi_unique_hospitals",
    "kpi_unique_patients", "executive_overview", "admissions_trend", "top_hospitals", "insurance_mix",
    "disease_trends", "bed_census", "bed_census_peak", "doctor_patient_ratio", "treatment_outcomes",
    "data_freshness", "hospital_scorecard", "monthly_hospital_kpis", "condition_cost_by_insurer",
    "los_histogram", "age_gender_mix", "seasonal_condition_share", "approx_stay_quantiles",
    "patient_linkage", "admissions_stream_daily_counts", "stage_row_counts",
    "readmissions_30d", "length_of_stay_outliers",
)
_SNAPSHOT_BASED = (
    "disease_history_merge", "disease_daily_new_cases", "disease_stream_latest", "disease_daily_extract",
    "validate_extract",
)
_STANDALONE = (
    "null_profile", "rejection_counts", "silver_light_load", "disease_snapshot_flatten", "fetch_health",
    "country_mortality", "fetch_status_windows", "duplicate_count", "detect_date_format",
)
# Queries that return silver itself, under another name.
_ALIASES = {"admissions_stream_ingest": "silver_full_load"}

QUERIES = (*_SILVER_BASED, *_SNAPSHOT_BASED, *_STANDALONE, *_ALIASES)


def _read(name: str) -> str:
    return resources.files("wardlake.plans").joinpath("sql", f"{name}.sql").read_text()


def _with(prefix_name: str, prefix_sql: str, body: str) -> str:
    body = body.strip()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    head = f"WITH {prefix_name} AS (\n{prefix_sql.strip()}\n)"
    if body[:4].upper() == "WITH":
        return f"{head},\n{body[4:].lstrip()}"
    return f"{head}\n{body}"


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``."""
    name = _ALIASES.get(name, name)
    if name in _SILVER_BASED:
        return _with("silver", _read("silver_full"), _read(name))
    if name in _SNAPSHOT_BASED:
        return _with("snapshots", _read("disease_snapshot_flatten"), _read(name))
    if name in _STANDALONE:
        return _read(name)
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one."""
    return {name: reference_sql(name) for name in QUERIES}
