"""Plan shape and invariants: no Python evaluation, pushed filters, partition pruning, and results that do not
depend on partitioning."""

from __future__ import annotations

import contextlib
import io
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match, data_root
from tests.rows import raw_frame, raw_row
from wardlake import jobs
from wardlake.plans.silver import clean_full, load_silver_full

PLAN_QUERIES = [
    "vw_early_warning", "fact_admissions", "bed_census", "patient_linkage", "hospital_scorecard",
    "approx_stay_quantiles", "rejection_counts", "disease_history_merge", "fetch_health", "stay_length_model",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_evaluation_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_row_rules_reach_the_raw_scan(spark):
    raw = jobs.raw_admissions(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(clean_full(raw, "yyyy-MM-dd"))
    assert "PushedFilters: [IsNotNull(age), IsNotNull(gender)" in plan
    assert "GreaterThanOrEqual(age,0)" in plan and "LessThanOrEqual(age,120)" in plan


def test_a_load_brings_copies_and_age_groups_together_in_one_shuffle(spark):
    raw = raw_frame(spark, [raw_row(age=10), raw_row(age=70)])
    tree = _plan(clean_full(raw, "yyyy-MM-dd", gather_by_age_group=True)).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and tree.index("HashAggregate") < tree.index("Exchange") > tree.rindex("HashAggregate")


def test_stored_silver_prunes_age_group_partitions(spark, scratch):
    raw = raw_frame(spark, [raw_row(name="A", age=10), raw_row(name="B", age=70)])
    table = load_silver_full(spark, raw, scratch + "/silver").table
    seniors = table.where(F.col("age_group") == "Senior")
    plan = _plan(seniors)
    assert "PartitionFilters: [isnotnull(age_group" in plan
    assert [r.patient_name for r in seniors.collect()] == ["B"]


def _dirty_rows(seed: int, n: int = 60):
    # Made-up dirty admission rows: repeated rows, padded names, NULLs, bad ages, bad and reversed dates.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append(raw_row(
            name=rnd.choice(["ana lind", " ANA LIND", "Bo Berg", None, "bo  berg"]),
            age=rnd.choice([-1, 0, 17, 64, 120, 121, None]),
            gender=rnd.choice(["Female", "M", None]),
            medical_condition=rnd.choice(["Asthma", "asthma ", None, "Unknown"]),
            date_of_admission=rnd.choice(["2024-01-05", "2023-12-31", "01/06/2024", "TBD", None, "2021-02-30"]),
            discharge_date=rnd.choice(["2024-01-08", "2024-01-04", "2024-01-05", None, "2024-13-01"]),
            doctor=rnd.choice(["Dr. Tiv Orran", None]),
            billing_amount=rnd.choice([100.0, -5.0, None]),
        ))
        if rnd.random() < 0.2:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("seed", [4, 5])
def test_cleaning_does_not_depend_on_partitioning(spark, seed):
    raw = raw_frame(spark, _dirty_rows(seed))
    one = clean_full(raw.coalesce(1)).collect()
    many = clean_full(raw.repartition(7)).collect()
    assert_rows_match(many, one)


def test_reports_read_only_the_columns_they_use(spark):
    tables = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.vw_early_warning(spark, tables))
    read = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert read == "struct<medical_condition:string,billing_amount:double,length_of_stay:int>"
    plan = _plan(jobs.kpi_unique_patients(spark, tables))
    assert "ReadSchema: struct<patient_name:string>" in plan
