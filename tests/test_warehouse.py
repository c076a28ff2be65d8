"""Views, the fact at both grains, and the export round trip, on made-up rows."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import assert_rows_match
from tests.rows import raw_frame, raw_row
from wardlake.plans import kpis, reports, warehouse
from wardlake.plans.export import export_cleaned
from wardlake.plans.silver import clean_full, load_silver_full


def test_fact_repeats_per_profile_and_drops_unknown_keys(spark):
    raw = raw_frame(spark, [
        raw_row(name="P", discharge_date="2024-01-07"),                # stay 2
        raw_row(name="P", discharge_date="2024-01-10"),                # stay 5: a second profile of P
        raw_row(name="Q", doctor=None),
    ])
    silver = clean_full(raw)
    assert warehouse.fact_admissions(silver).count() == 4
    assert warehouse.fact_admissions_count(silver).first().row_count == 4
    assert warehouse.fact_one_per_admission(silver).count() == 2


def test_views_are_found_by_name_in_every_session(spark, scratch):
    first = load_silver_full(spark, raw_frame(spark, [raw_row(name="P"), raw_row(name="R", hospital=None)]), scratch + "/a")
    assert len(warehouse.register_views(spark, first.path)) == 13
    other = spark.newSession()
    assert other.sql("SELECT count(*) AS n FROM FACT_ADMISSIONS").first().n == 1
    assert other.sql("select count(*) as n from Vw_Patients").first().n == 2
    counts = {r.view_name: r.row_count for r in warehouse.view_row_counts(spark).collect()}
    assert counts["dim_hospital"] == 2 and counts["vw_admissions"] == 2 and counts["fact_admissions"] == 1

    second = load_silver_full(spark, raw_frame(spark, [raw_row(name=n) for n in "XYZ"]), scratch + "/b")
    warehouse.register_views(spark, second.path)
    assert {r.patient_name for r in other.table("vw_patients").collect()} == {"X", "Y", "Z"}


def test_catalog_views_equal_their_functions(spark):
    raw = raw_frame(spark, [raw_row(name=f"P{i % 7}", age=i, doctor=None if i % 5 == 0 else f"D{i % 3}", billing_amount=float(i),
                                    medical_condition="Asthma" if i % 2 else "Flu", discharge_date=f"2024-01-{5 + i % 20:02d}") for i in range(60)])
    load = load_silver_full(spark, raw, tempfile.mkdtemp(prefix="wardlake-test-") + "/silver")
    for name in warehouse.register_views(spark, load.path):
        build = getattr(warehouse, name, None) or getattr(reports, name)
        view, expected = spark.table(name), build(load.table)
        assert view.schema.simpleString() == expected.schema.simpleString()
        assert_rows_match(view.collect(), expected.collect())


@pytest.mark.parametrize(("cases", "level"), [(2000, "Normal"), (2001, "Warning"), (5000, "Warning"), (5001, "High Risk")])
def test_warning_levels_change_above_their_bounds(spark, cases, level):
    silver = clean_full(raw_frame(spark, [raw_row()])).crossJoin(spark.range(cases)).drop("id")
    row = reports.vw_early_warning(silver).first()
    assert (row.total_cases, row.warning_level, row.avg_cost, row.avg_stay) == (cases, level, 100.0, 3.0)


def test_measures_and_billing_divisor(spark):
    raw = raw_frame(spark, [raw_row(name="A", billing_amount=100.0), raw_row(name="B", billing_amount=None)])
    silver = clean_full(raw)
    row = kpis.executive_overview(silver).first()
    assert (row.total_admissions, row.total_revenue, row.avg_billing) == (2, 100.0, 50.0)
    assert warehouse.vw_admissions(silver).agg({"billing_amount": "avg"}).first()[0] == 100.0


def test_export_round_trip_keeps_text_and_nulls(spark, scratch):
    # Made-up names with padding, tabs, commas, quotes and a line break.
    raw = raw_frame(spark, [
        raw_row(name="a  b", hospital='North "Main", Wing\tB', doctor=None, billing_amount=1234567.89),
        raw_row(name="c", hospital="line\nbreak", medication=None, billing_amount=-0.01),
        raw_row(name="e", hospital="x", billing_amount=None, room_number=None),
    ])
    silver = load_silver_full(spark, raw, scratch + "/silver").table
    out = export_cleaned(spark, silver, scratch + "/export")
    assert sorted((r.format, r.row_count) for r in out.counts.collect()) == [("csv", 3), ("parquet", 3)]
    assert_rows_match(out.csv.collect(), silver.collect())
    assert_rows_match(out.parquet.collect(), silver.collect())


def test_check_queries_in_sql_over_the_published_views(spark):
    import os

    from tests.conftest import data_root
    from wardlake import jobs

    tables = os.path.join(data_root(), "odd")
    jobs.warehouse_views_publish(spark, tables)
    checks = {
        "patient_count": "SELECT COUNT(*) AS total_patients FROM VW_PATIENTS",
        "null_name_count": "SELECT COUNT(*) AS null_names FROM VW_PATIENTS WHERE patient_name IS NULL",
        "common_conditions": "SELECT medical_condition, COUNT(*) AS cases FROM VW_ADMISSIONS "
                             "GROUP BY medical_condition ORDER BY cases DESC, medical_condition",
        "avg_cost": "SELECT AVG(billing_amount) AS avg_cost FROM VW_ADMISSIONS",
        "early_warning_ranked": "SELECT * FROM VW_EARLY_WARNING ORDER BY total_cases DESC, medical_condition",
    }
    for name, sql in checks.items():
        assert_rows_match(spark.sql(sql).collect(), getattr(jobs, name)(spark, tables).collect(), ordered=True)
