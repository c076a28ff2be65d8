"""Column functions on small made-up values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardlake.functions.bands import full_age_group, light_age_group, season
from wardlake.functions.dates import date_parts, hour_start, iso_calendar_date, strict_date
from wardlake.functions.names import title_name

DATE_TEXTS = ["2024-01-05", " 2024-01-05", "2024-01-05 00:00:00", "2021-02-30", "2022-13-01", "0000-00-00",
              "2024-1-5", "01/06/2024", "13/01/2024", "31/31/2021", "+2024-01-05", "2024-02-29", "2023-02-29",
              "12/31/2024", "", "TBD", None, "2024-01-05\n", "N/A"]


@pytest.mark.parametrize("pattern", ["yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy"])
def test_strict_date_agrees_with_the_formatter(spark, pattern):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "t string")
    rows = df.select(strict_date("t", pattern).cast("string").alias("a"),
                     F.try_to_date("t", pattern).cast("string").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_iso_calendar_date_is_lenient_about_padding_and_time(spark):
    texts = [" 2024-01-05 ", "2024-01-05 10:30:00", "2024-01-05T10:30", "2024-02-30", "05/01/2024", None]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(iso_calendar_date("t").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5)] * 3 + [None, None, None]


def test_bands_and_names(spark):
    df = spark.createDataFrame(
        [(17, "2024-02-01", "  mARy o'NEIL "), (None, None, None)], "a int, d string, n string"
    )
    rows = df.select(full_age_group("a").alias("f"), light_age_group("a").alias("l"),
                     season(F.to_date("d")).alias("s"), title_name("n").alias("t"),
                     title_name("n", trim=False).alias("u")).collect()
    assert tuple(rows[0]) == ("Child", "Young", "Winter", "Mary O'neil", "  Mary O'neil ")
    assert tuple(rows[1]) == ("Senior", "Senior", "Fall", None, None)


def test_date_parts_and_hour_start(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59, 999),)], "t timestamp_ntz")
    row = df.select(*date_parts(F.to_date("t")), hour_start("t").alias("h")).first()
    assert (row.year, row.month, row.day, row.h) == (2024, 2, 29, dt.datetime(2024, 2, 29, 23, 0))
