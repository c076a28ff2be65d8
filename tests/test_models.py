"""Held-out accuracy of the stay model and the admissions forecast on the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wardlake import jobs
from wardlake.functions.dates import month_start
from wardlake.plans.models import admissions_forecast, stay_length_model


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stay_model_beats_condition_mean(spark, scale):
    silver = jobs.silver(spark, os.path.join(data_root(), scale))
    row = stay_length_model(silver).first()
    n_train = silver.where(F.col("admission_date") < F.lit(dt.date(2024, 1, 1))).count()
    n_test = silver.where(F.year("admission_date") == 2024).count()
    assert (row.train_rows, row.test_rows) == (n_train, n_test)
    assert row.mae < row.baseline_mae


def test_forecast_beats_same_month_last_year_on_held_out_year(spark):
    silver = jobs.silver(spark, os.path.join(data_root(), "sf0.01"))
    history = silver.where(F.col("admission_date") < F.lit(dt.date(2024, 1, 1)))
    forecast = {(r.medical_condition, r.month): r.forecast_admissions
                for r in admissions_forecast(history, horizon=12).collect()}
    monthly = {(r.medical_condition, r.month): r.n for r in silver.groupBy(
        "medical_condition", month_start("admission_date").alias("month")).agg(F.count("*").alias("n")).collect()}
    big = {c for (c, m), n in monthly.items() if m.year == 2023 and n >= 20}
    err_model = err_naive = 0.0
    for c in big:
        for mo in range(1, 13):
            actual = monthly.get((c, dt.date(2024, mo, 1)), 0)
            err_model += abs(forecast.get((c, dt.date(2024, mo, 1)), 0.0) - actual)
            err_naive += abs(monthly.get((c, dt.date(2023, mo, 1)), 0) - actual)
    assert big and err_model < err_naive
    months = sorted({m for (_, m) in forecast})
    assert months[0] == dt.date(2024, 1, 1) and len(months) == 12


def test_models_on_degenerate_inputs(spark):
    from tests.rows import raw_frame, raw_row
    from wardlake.plans.silver import clean_full

    only_2024 = clean_full(raw_frame(spark, [raw_row(name="A"), raw_row(name="B")]))
    row = stay_length_model(only_2024).first()
    assert (row.train_rows, row.test_rows) == (0, 2) and row.mae is None and row.baseline_mae is None
    no_2024 = clean_full(raw_frame(spark, [raw_row(name="A", date_of_admission="2019-05-01",
                                                     discharge_date="2019-05-03")]))
    row = stay_length_model(no_2024).first()
    assert (row.train_rows, row.test_rows) == (1, 0) and row.mae is None
    forecast = admissions_forecast(no_2024, horizon=3).collect()
    assert [r.month for r in forecast] == [dt.date(2019, 6, 1), dt.date(2019, 7, 1), dt.date(2019, 8, 1)]
    empty = clean_full(raw_frame(spark, [raw_row(age=-1)]))
    assert admissions_forecast(empty).count() == 0
