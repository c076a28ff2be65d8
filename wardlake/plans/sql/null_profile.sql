SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       CAST(null_count AS DOUBLE) / CAST(nullif(n, 0) AS DOUBLE) AS null_share
FROM (
  SELECT 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'age' AS column_name, count(*) FILTER (WHERE "age" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'blood_type' AS column_name, count(*) FILTER (WHERE "blood_type" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'medical_condition' AS column_name, count(*) FILTER (WHERE "medical_condition" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'date_of_admission' AS column_name, count(*) FILTER (WHERE "date_of_admission" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'doctor' AS column_name, count(*) FILTER (WHERE "doctor" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'hospital' AS column_name, count(*) FILTER (WHERE "hospital" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'insurance_provider' AS column_name, count(*) FILTER (WHERE "insurance_provider" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'billing_amount' AS column_name, count(*) FILTER (WHERE "billing_amount" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'room_number' AS column_name, count(*) FILTER (WHERE "room_number" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'admission_type' AS column_name, count(*) FILTER (WHERE "admission_type" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'discharge_date' AS column_name, count(*) FILTER (WHERE "discharge_date" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'medication' AS column_name, count(*) FILTER (WHERE "medication" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
  UNION ALL SELECT 'test_results' AS column_name, count(*) FILTER (WHERE "test_results" IS NULL) AS null_count, count(*) AS n FROM admissions_raw
) AS c
