"""Edge cases of the two cleaning profiles on small made-up rows."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import functions as F

from tests.rows import raw_frame, raw_row
from wardlake.plans.silver import (
    clean_full,
    clean_light,
    detect_full_date_pattern,
    load_silver_from_csv,
    load_silver_full,
)
from wardlake.schemas import RAW_ADMISSIONS, SILVER, SILVER_LIGHT
from wardlake.sources.admissions import read_admissions
from wardlake.sources.files import write_csv


def test_age_range_is_inclusive(spark):
    raw = raw_frame(spark, [raw_row(name=f"P{a}", age=a) for a in (-1, 0, 120, 121)])
    ages = sorted(r.age for r in clean_full(raw).collect())
    assert ages == [0, 120]


def test_full_age_bands_change_at_each_boundary(spark):
    ages = (17, 18, 34, 35, 49, 50, 64, 65)
    raw = raw_frame(spark, [raw_row(name=f"P{a}", age=a) for a in ages])
    got = {r.age: r.age_group for r in clean_full(raw).collect()}
    assert got == {17: "Child", 18: "Young_Adult", 34: "Young_Adult", 35: "Adult", 49: "Adult",
                   50: "Middle_Age", 64: "Middle_Age", 65: "Senior"}


def test_light_age_bands(spark):
    raw = raw_frame(spark, [raw_row(name=f"P{a}", age=a) for a in (34, 35, 59, 60)])
    got = {r.age: r.Age_Group for r in clean_light(raw).collect()}
    assert got == {34: "Young", 35: "Middle", 59: "Middle", 60: "Senior"}


def test_padding_merges_in_full_but_not_light(spark):
    raw = raw_frame(spark, [raw_row(name="ana lind"), raw_row(name="  ANA LIND ")])
    assert clean_full(raw).count() == 1
    assert clean_light(raw).count() == 2


def test_null_and_unknown_condition_both_survive(spark):
    raw = raw_frame(spark, [raw_row(medical_condition=None), raw_row(medical_condition="Unknown")])
    rows = clean_full(raw).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_null_doctor_kept_in_full_dropped_in_light(spark):
    raw = raw_frame(spark, [raw_row(doctor=None)])
    assert clean_full(raw).count() == 1
    assert clean_light(raw).count() == 0


def test_name_cleaning_trims_spaces_only(spark):
    raw = raw_frame(spark, [raw_row(name="  o'NEIL smith-JONES\u00a0 "), raw_row(name="\tbai  HEVU")])
    names = sorted(r.patient_name for r in clean_full(raw).collect())
    assert names == ["\tbai  Hevu", "O'neil Smith-jones\u00a0"]


def test_iso_wins_and_other_formats_are_dropped(spark):
    raw = raw_frame(spark, [raw_row(name="A", date_of_admission="2024-01-05"),
                            raw_row(name="B", date_of_admission="01/06/2024", discharge_date="01/08/2024")])
    assert detect_full_date_pattern(raw) == "yyyy-MM-dd"
    assert [r.patient_name for r in clean_full(raw).collect()] == ["A"]


def test_day_first_is_chosen_when_month_first_cannot_read(spark):
    raw = raw_frame(spark, [raw_row(name="A", date_of_admission="25/12/2024", discharge_date="26/12/2024"),
                            raw_row(name="B", date_of_admission="13/01/2024", discharge_date="14/01/2024")])
    assert detect_full_date_pattern(raw) == "dd/MM/yyyy"
    assert clean_full(raw).count() == 2


def test_month_first_is_chosen_before_day_first(spark):
    raw = raw_frame(spark, [raw_row(name="A", date_of_admission="25/12/2024", discharge_date="12/27/2024"),
                            raw_row(name="B", date_of_admission="03/04/2024", discharge_date="03/05/2024")])
    assert detect_full_date_pattern(raw) == "MM/dd/yyyy"
    rows = clean_full(raw).collect()
    assert [(r.patient_name, r.admission_date) for r in rows] == [("B", dt.date(2024, 3, 4))]


def test_bad_dates_and_negative_stays(spark):
    raw = raw_frame(spark, [
        raw_row(name="A", discharge_date="2024-01-04"),          # discharge before admission
        raw_row(name="B", discharge_date="2024-01-05"),          # same day
        raw_row(name="C", discharge_date="2021-02-30"),          # no such date
        raw_row(name="D", date_of_admission=" 2024-01-05"),      # padded
        raw_row(name="E", date_of_admission="2024-01-05 00:00:00"),
    ])
    rows = {r.patient_name: r.length_of_stay for r in clean_full(raw).collect()}
    assert rows == {"B": 0}
    light = {r.name: r.Length_of_Stay for r in clean_light(raw).collect()}
    assert light == {"A": -1, "B": 0, "C": None, "D": 3, "E": 3}


def test_seasons_change_between_months(spark):
    months = (2, 3, 5, 6, 8, 9, 11, 12)
    raw = raw_frame(spark, [raw_row(name=f"P{m}", date_of_admission=f"2024-{m:02d}-01",
                                    discharge_date=f"2024-{m:02d}-02") for m in months])
    got = {r.admission_date.month: r.admission_season for r in clean_full(raw).collect()}
    assert got == {2: "Winter", 3: "Spring", 5: "Spring", 6: "Summer", 8: "Summer", 9: "Fall",
                   11: "Fall", 12: "Winter"}


def test_schemas(spark):
    raw = raw_frame(spark, [raw_row()])
    assert clean_full(raw).schema.simpleString() == SILVER.simpleString()
    assert clean_light(raw).schema.simpleString() == SILVER_LIGHT.simpleString()


def test_silver_load_reports_and_replaces(spark, scratch, caplog):
    rows = [raw_row(name="A"), raw_row(name="a "), raw_row(name="B", age=130), raw_row(name=None)]
    raw = raw_frame(spark, rows)
    path = scratch + "/silver"
    with caplog.at_level(logging.INFO):
        first = load_silver_full(spark, raw, path)
    assert (first.loaded_rows, first.duplicate_rows, first.age_filtered_rows) == (4, 1, 1)
    assert first.written_rows == first.read_back_rows == 1
    assert first.date_pattern == "yyyy-MM-dd"
    second = load_silver_full(spark, raw_frame(spark, rows[:1] + [raw_row(name="C")]), path)
    assert second.read_back_rows == 2
    assert sorted(r.patient_name for r in second.table.collect()) == ["A", "C"]
    assert second.table.columns == SILVER.fieldNames()


def test_bad_column_names_warn_once_each(spark, scratch, caplog):
    from wardlake.sources.files import write_table

    df = spark.range(1).select(F.lit(1).alias("a (b)"), F.lit(2).alias("ok"))
    with caplog.at_level(logging.WARNING):
        write_table(df, scratch + "/t")
    warned = [r for r in caplog.records if "contains the character" in r.getMessage()]
    assert len(warned) == 3


HEADERS = ["Name", "Age", "Gender", "Blood Type", "Medical Condition", "Date of Admission", "Doctor", "Hospital",
           "Insurance Provider", "Billing Amount", "Room Number", "Admission Type", "Discharge Date", "Medication",
           "Test Results"]


def test_csv_export_with_original_headers_reads_into_the_raw_schema(spark, scratch):
    # Made-up names with the characters that a CSV has to quote.
    rows = [raw_row(name=' Ana "Bo", Lind ', billing_amount=12.5), raw_row(name=None, room_number=None),
            raw_row(name="two\nlines\r\nand, more", doctor="back\\slash\\", hospital='"', medication="\ttab"),
            raw_row(name="#1", billing_amount=1.5e9)]
    write_csv(raw_frame(spark, rows).toDF(*HEADERS), scratch + "/export")
    back = read_admissions(spark, scratch + "/export", fmt="csv")
    assert back.schema == RAW_ADMISSIONS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_unreadable_numbers_in_a_csv_are_null(spark, scratch):
    bad = [("n/a", "1e400x", ""), ("12.5", "NaN", "1O1"), (" 40", " -1.5e2 ", "+7"), ("99999999999", "Infinity", "12f")]
    text = spark.createDataFrame([("p", *row) for row in bad], "Name string, Age string, Billing_Amount string, Room_Number string")
    full = text.select(*[F.col(c) if c in text.columns else F.lit("").alias(c) for c in (h.replace(" ", "_") for h in HEADERS)])
    write_csv(full.toDF(*HEADERS).coalesce(1), scratch + "/export")
    back = read_admissions(spark, scratch + "/export", fmt="csv").collect()
    assert [(r.age, r.billing_amount, r.room_number) for r in back] == [
        (None, None, None), (None, None, None), (40, -150.0, 7), (None, None, None)]
    assert {(r.name, r.gender) for r in back} == {("p", None)}


def test_silver_from_a_csv_export_equals_silver_from_the_table(spark, scratch):
    rows = [raw_row(name="A"), raw_row(name="a "), raw_row(name="B", hospital="line\nbreak", doctor=None), raw_row(age=None)]
    write_csv(raw_frame(spark, rows).toDF(*HEADERS), scratch + "/export")
    load = load_silver_from_csv(spark, scratch + "/export", scratch + "/raw", scratch + "/silver")
    assert sorted(load.table.collect()) == sorted(clean_full(raw_frame(spark, rows)).collect())
    assert (load.loaded_rows, load.duplicate_rows, load.read_back_rows) == (4, 1, 2)


def test_an_age_group_of_a_small_table_is_one_file(spark, scratch):
    rows = [raw_row(name=f"P{i}", age=i % 90) for i in range(400)]
    load = load_silver_full(spark, raw_frame(spark, rows).repartition(16), scratch + "/silver")
    assert len(load.table.inputFiles()) == 5
