"""Schemas, column names and default values shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw admissions export, in the export's column order (headers lower-cased, spaces as underscores).
RAW_ADMISSIONS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("blood_type", T.StringType()),
        T.StructField("medical_condition", T.StringType()),
        T.StructField("date_of_admission", T.StringType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
        T.StructField("billing_amount", T.DoubleType()),
        T.StructField("room_number", T.IntegerType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("discharge_date", T.StringType()),
        T.StructField("medication", T.StringType()),
        T.StructField("test_results", T.StringType()),
    ]
)

# Renames applied by the full cleaning profile (raw name -> silver name); other columns keep their names.
FULL_RENAMES = {
    "name": "patient_name",
    "doctor": "doctor_name",
    "hospital": "hospital_name",
    "medication": "medication_name",
    "date_of_admission": "admission_date",
}

# Person and place names that are trimmed and title-cased by the full profile.
NAME_COLUMNS = ("patient_name", "doctor_name", "hospital_name")

# Columns whose NULL removes a row in the full profile.
REQUIRED_COLUMNS = ("patient_name", "age", "gender", "admission_date", "discharge_date")

# Defaults for NULLs in the full profile.
FILL_DEFAULTS = {
    "medical_condition": "Unknown",
    "insurance_provider": "Not Specified",
    "medication_name": "Not Prescribed",
    "test_results": "Pending",
    "blood_type": "Unknown",
    "admission_type": "Standard",
}

# Accepted ages, both ends inclusive.
AGE_RANGE = (0, 120)

# Date patterns tried in this order; the first that reads some admission date wins.
DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")

# Full-profile age bands: (exclusive upper bound, label); older ages are "Senior".
FULL_AGE_BANDS = ((18, "Child"), (35, "Young_Adult"), (50, "Adult"), (65, "Middle_Age"))
# Light-profile age bands.
LIGHT_AGE_BANDS = ((35, "Young"), (60, "Middle"))
OLDEST_BAND = "Senior"

# Seasons by month of admission; any other month is "Fall".
SEASONS = (((12, 1, 2), "Winter"), ((3, 4, 5), "Spring"), ((6, 7, 8), "Summer"))
LAST_SEASON = "Fall"

# Characters that table formats with strict column naming reject.
FORBIDDEN_NAME_CHARS = (" ", ",", ";", "{", "}", "(", ")", "\n", "\t", "=")

SILVER = T.StructType(
    [
        T.StructField("patient_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("blood_type", T.StringType()),
        T.StructField("medical_condition", T.StringType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("doctor_name", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
        T.StructField("billing_amount", T.DoubleType()),
        T.StructField("room_number", T.IntegerType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("medication_name", T.StringType()),
        T.StructField("test_results", T.StringType()),
        T.StructField("length_of_stay", T.IntegerType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("admission_season", T.StringType()),
    ]
)

SILVER_LIGHT = T.StructType(
    list(RAW_ADMISSIONS.fields)
    + [T.StructField("Length_of_Stay", T.IntegerType()), T.StructField("Age_Group", T.StringType())]
)

# Landing log of disease-statistics API responses.
DISEASE_PAYLOADS = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Count keys read from each country object of a disease-API response.
DISEASE_COUNTS = ("cases", "deaths", "recovered", "active", "population")

DISEASE_EXTRACT = T.StructType(
    [T.StructField("country", T.StringType())] + [T.StructField(c, T.LongType()) for c in DISEASE_COUNTS]
)

# The hospitals' own operational tables; ``hospital_id`` and ``patient_id`` mean the same in all of them.
HOSPITAL_STAYS = T.StructType(
    [
        T.StructField("stay_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("hospital_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("medical_condition", T.StringType()),
        T.StructField("admitted_at", T.TimestampNTZType()),
        T.StructField("discharged_at", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("billing_amount", T.DoubleType()),
    ]
)

BED_CAPACITY = T.StructType(
    [
        T.StructField("capacity_id", T.LongType()),
        T.StructField("hospital_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("beds", T.IntegerType()),
    ]
)

APPOINTMENTS = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("hospital_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("scheduled_at", T.TimestampNTZType()),
        T.StructField("reminder_sent", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("seen_at", T.TimestampNTZType()),
    ]
)

SURVEYS = T.StructType(
    [
        T.StructField("survey_id", T.LongType()),
        T.StructField("appointment_id", T.LongType()),
        T.StructField("answered_at", T.TimestampNTZType()),
        T.StructField("score", T.IntegerType()),
    ]
)
