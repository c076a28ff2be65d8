"""Bodies and values that a landed response may have, with the rows expected of each. All are made up for the tests."""

import datetime as dt

import pytest

from wardlake.functions.dates import iso_calendar_date
from wardlake.plans.models import admissions_forecast
from wardlake.schemas import SILVER

SCHEMA = "landing_id long, fetched_at timestamp_ntz, landed_at timestamp_ntz, source string, http_status int, payload string"


def landing(spark, body):
    day = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(1, day, day, "api_v3", 200, body)], SCHEMA)


def test_text_after_a_date_must_be_a_time(spark):
    texts = ["2024-01-05 TBD", "2024-01-05 00:00:00", " 2024-01-05T10:30 ", "2024-01-05", "2024-01-05x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_calendar_date("t").alias("d")).collect()
    assert [r.d is not None for r in rows] == [False, True, True, True, False]


@pytest.mark.parametrize("months", [7, 18, 72])
def test_flat_history_has_a_flat_forecast(spark, months):
    row = {f.name: None for f in SILVER.fields} | {"medical_condition": "Asthma"}
    days = [dt.date(2019 + k // 12, k % 12 + 1, 5) for k in range(months)]
    silver = spark.createDataFrame([tuple((row | {"admission_date": d}).values()) for d in days for _ in range(3)], SILVER)
    assert {round(r.forecast_admissions, 9) for r in admissions_forecast(silver).collect()} == {3.0}
