"""One entry point per published query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet`` (``admissions_raw``,
``disease_payloads``, ``disease_extract``, ``hospital_stays``, ``bed_capacity``, ``appointments``, ``surveys``). Silver-based queries read full-profile silver of the whole raw
export, which is written once per session to a fresh folder under ``spark.checkpoint.dir`` and reused while
the raw input is unchanged; jobs that write put their output in fresh folders there too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.episodes import chain_stays
from wardlake.plans import discharges, disease, export, infections, kpis, models, no_shows, operations, outbreaks, quality, reports, research, star, warehouse
from wardlake.plans.silver import load_silver_full, load_silver_light
from wardlake.plans.store import input_files, remember, stored_silver, stored_silver_load
from wardlake.session import application_id, run_dir
from wardlake.streaming import admissions as stream_admissions
from wardlake.streaming import disease as stream_disease
from wardlake.sources.admissions import read_admissions
from wardlake.sources.disease import read_disease_extract, read_payloads
from wardlake.sources.files import table_path
from wardlake.sources.operations import read_appointments, read_capacity, read_stays, read_surveys


def raw_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_admissions(spark, table_path(tables_dir, "admissions_raw"))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-profile silver of the whole raw export, stored once per session and input version."""
    return stored_silver(spark, table_path(tables_dir, "admissions_raw"))


# Loads that write and read back.
def silver_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, write and read back silver; the written table then serves the session's reports."""
    raw_path = table_path(tables_dir, "admissions_raw")
    out = run_dir(spark, "silver_full") + "/healthcare_cleaned"
    load = load_silver_full(spark, read_admissions(spark, raw_path), out)
    remember(spark, raw_path, load)
    return load.table


def silver_light_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "silver_light") + "/healthcare_silver"
    return load_silver_light(spark, raw_admissions(spark, tables_dir), out).table


def cleaned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export stored silver as CSV and Parquet and count both copies read back."""
    root = run_dir(spark, "cleaned_export")
    return export.export_cleaned(spark, silver(spark, tables_dir), root).counts


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.preview_rows(silver(spark, tables_dir))


# Views and the star schema.
def vw_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.vw_patients(silver(spark, tables_dir))


def vw_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.vw_hospitals(silver(spark, tables_dir))


def vw_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.vw_conditions(silver(spark, tables_dir))


def vw_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.vw_admissions(silver(spark, tables_dir))


def vw_early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vw_early_warning(silver(spark, tables_dir))


def vw_epidemic_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vw_epidemic_tracking(silver(spark, tables_dir))


def dim_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_patient(silver(spark, tables_dir))


def dim_doctor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_doctor(silver(spark, tables_dir))


def dim_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_hospital(silver(spark, tables_dir))


def dim_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_condition(silver(spark, tables_dir))


def dim_insurance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_insurance(silver(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.dim_date(silver(spark, tables_dir))


def fact_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.fact_admissions(silver(spark, tables_dir))


def fact_one_per_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.fact_one_per_admission(silver(spark, tables_dir))


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load silver into a new star schema with integer keys and return its facts with what their keys lead to."""
    return star.load_star_schema(silver(spark, tables_dir), run_dir(spark, "star_schema")).joined()


def research_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-identified admissions in which every combination of traits fits at least ten patient names."""
    return research.research_extract(silver(spark, tables_dir))


def warehouse_views_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the views over the stored silver table in the catalog and count each view's rows."""
    stored = stored_silver_load(spark, table_path(tables_dir, "admissions_raw"))
    names = warehouse.register_views(spark, stored.path)
    return warehouse.view_row_counts(spark, names)


# Check queries.
def early_warning_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.early_warning_ranked(silver(spark, tables_dir))


def common_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.common_conditions(warehouse.vw_admissions(silver(spark, tables_dir)))


def patient_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.patient_count(warehouse.vw_patients(silver(spark, tables_dir)))


def null_name_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.null_name_count(warehouse.vw_patients(silver(spark, tables_dir)))


def avg_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_cost(warehouse.vw_admissions(silver(spark, tables_dir)))


# Dashboard measures and KPIs.
def kpi_total_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_admissions(silver(spark, tables_dir))


def kpi_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_revenue(silver(spark, tables_dir))


def kpi_avg_los(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.avg_los(silver(spark, tables_dir))


def kpi_avg_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.avg_billing(silver(spark, tables_dir))


def kpi_unique_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.unique_hospitals(silver(spark, tables_dir))


def kpi_unique_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.unique_patients(silver(spark, tables_dir))


def executive_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.executive_overview(silver(spark, tables_dir))


def admissions_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.admissions_trend(silver(spark, tables_dir))


def top_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_hospitals(silver(spark, tables_dir))


def insurance_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.insurance_mix(silver(spark, tables_dir))


def disease_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.disease_trends(silver(spark, tables_dir))


def bed_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.bed_census(silver(spark, tables_dir))


def bed_census_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.bed_census_peak(silver(spark, tables_dir))


def doctor_patient_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.doctor_patient_ratio(silver(spark, tables_dir))


def treatment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.treatment_outcomes(silver(spark, tables_dir))


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.data_freshness(silver(spark, tables_dir))


def hospital_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hospital_scorecard(silver(spark, tables_dir))


def monthly_hospital_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_hospital_kpis(silver(spark, tables_dir))


def condition_cost_by_insurer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.condition_cost_by_insurer(silver(spark, tables_dir))


def los_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.los_histogram(silver(spark, tables_dir))


def age_gender_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.age_gender_mix(silver(spark, tables_dir))


def seasonal_condition_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.seasonal_condition_share(silver(spark, tables_dir))


def approx_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.stay_quantiles(silver(spark, tables_dir))


def approx_billing_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.billing_quantiles(silver(spark, tables_dir))


def approx_unique_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_unique_patients(silver(spark, tables_dir))


def patient_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.patient_linkage(silver(spark, tables_dir))


def length_of_stay_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.length_of_stay_outliers(silver(spark, tables_dir))


def readmissions_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.readmissions(silver(spark, tables_dir), within_days=30)


def outbreak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a condition's admissions rise well above its last eight."""
    return outbreaks.outbreak_alerts(silver(spark, tables_dir))


# Hospital operations.
def stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stays(spark, table_path(tables_dir, "hospital_stays"))


def care_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and overlapping stays of each patient, joined into episodes of care."""
    return chain_stays(stays(spark, tables_dir))


def bed_occupancy_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied share of each hospital's beds per month."""
    capacity = read_capacity(spark, table_path(tables_dir, "bed_capacity"))
    return operations.bed_occupancy_rate(stays(spark, tables_dir), capacity)


def no_show_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk that a patient misses each coming appointment."""
    return no_shows.no_show_risk(read_appointments(spark, table_path(tables_dir, "appointments")))


def readmission_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk that a patient who was discharged is back within 30 days."""
    return discharges.readmission_risk(stays(spark, tables_dir))


def ward_infection_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influenza stays, joined through shared wards and patients who moved on."""
    return infections.ward_infection_clusters(stays(spark, tables_dir))


def inpatient_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.inpatient_mortality(stays(spark, tables_dir))


def revenue_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.revenue_by_department(stays(spark, tables_dir))


def patient_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    appointments = read_appointments(spark, table_path(tables_dir, "appointments"))
    return operations.patient_experience(appointments, read_surveys(spark, table_path(tables_dir, "surveys")))


# Data quality.
def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(raw_admissions(spark, tables_dir))


def rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows removed by each rule of the full profile, and the rows kept."""
    return quality.rejection_counts(raw_admissions(spark, tables_dir))


def billing_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.billing_outliers(silver(spark, tables_dir))


def incomplete_copy_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw admissions without records that were sent again with a value missing."""
    return quality.without_incomplete_copies(raw_admissions(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows removed as duplicates."""
    return quality.duplicate_count(raw_admissions(spark, tables_dir))


def detect_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_format_hits(raw_admissions(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per stage of the load that wrote the stored silver, with the disease extract's size."""
    load = stored_silver_load(spark, table_path(tables_dir, "admissions_raw"))
    extract = read_disease_extract(spark, table_path(tables_dir, "disease_extract"))
    return quality.stage_row_counts(spark, load, extract)


# Disease statistics.


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_payloads(spark, table_path(tables_dir, "disease_payloads"))


def disease_snapshot_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disease.disease_snapshot_flatten(payloads(spark, tables_dir))


def disease_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every landing into a fresh history table and return it."""
    root = run_dir(spark, "disease_history")
    history = stream_disease.history_upserts(
        spark, table_path(tables_dir, "disease_payloads"), root + "/history", root + "/checkpoint"
    )
    return history.select(*disease.HISTORY_COLUMNS)


def disease_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disease.daily_new_cases(disease.disease_history(payloads(spark, tables_dir)))


def disease_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day incidence of every country and day of 2024."""
    return disease.disease_incidence(disease_snapshot_flatten(spark, tables_dir))


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disease.fetch_health(payloads(spark, tables_dir))


def country_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disease.country_mortality(read_disease_extract(spark, table_path(tables_dir, "disease_extract")))


def disease_daily_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "disease_extract") + "/api_disease_data"
    return disease.disease_daily_extract(spark, payloads(spark, tables_dir), out).table


def validate_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest daily extract, then count its records as the validation step does."""
    out = run_dir(spark, "disease_extract") + "/api_disease_data"
    disease.disease_daily_extract(spark, payloads(spark, tables_dir), out)
    return disease.validate_extract(spark, out)


# Streams. The admissions ingest keeps one sink and checkpoint per session and raw input: a later call resumes
# it (processing only what landed since) unless a file that it has read was replaced, and the daily counts read its committed silver.
_ingests: dict[tuple, str] = {}


def _ingest(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    raw_path = table_path(tables_dir, "admissions_raw")
    key = (application_id(spark), raw_path)
    files = input_files(spark, raw_path)
    root = _ingests.get(key)
    if root is None or not spark.read.parquet(root + "/files").join(files, files.columns, "left_anti").isEmpty():
        root = _ingests[key] = run_dir(spark, "admissions_stream")  # a file that was read has changed or gone
    files.write.mode("overwrite").parquet(root + "/files")
    table = stream_admissions.ingest_admissions(spark, raw_path, root + "/silver", root + "/checkpoint")
    return root, table


def admissions_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir)[1]


def admissions_stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _ingest(spark, tables_dir)
    counts = run_dir(spark, "admissions_daily_counts")
    return stream_admissions.daily_counts(
        spark, root + "/silver", counts + "/daily_counts", counts + "/checkpoint"
    )


def disease_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "disease_latest")
    return stream_disease.latest_counts(
        spark, table_path(tables_dir, "disease_payloads"), root + "/latest", root + "/checkpoint"
    )


def fetch_status_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "fetch_status_windows")
    return stream_disease.status_windows(
        spark, table_path(tables_dir, "disease_payloads"), root + "/windows", root + "/checkpoint"
    )


# Models.
def stay_length_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stay_length_model(silver(spark, tables_dir))


def admissions_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.admissions_forecast(silver(spark, tables_dir))
