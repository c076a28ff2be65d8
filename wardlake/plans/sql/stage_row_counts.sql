WITH named_rows AS (
  SELECT
    array_to_string(list_transform(string_split(trim(name, ' '), ' '),
      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS patient_name,
    age, gender, blood_type, medical_condition,
    date_of_admission AS admission_date,
    array_to_string(list_transform(string_split(trim(doctor, ' '), ' '),
      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS doctor_name,
    array_to_string(list_transform(string_split(trim(hospital, ' '), ' '),
      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS hospital_name,
    insurance_provider, billing_amount, room_number, admission_type, discharge_date,
    medication AS medication_name, test_results
  FROM admissions_raw
), aged AS (
  SELECT * FROM (SELECT DISTINCT * FROM named_rows) AS d
  WHERE patient_name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
    AND admission_date IS NOT NULL AND discharge_date IS NOT NULL AND age BETWEEN 0 AND 120
)
SELECT 'admissions_loaded' AS stage, CAST((SELECT count(*) FROM admissions_raw) AS BIGINT) AS row_count
UNION ALL SELECT 'disease_loaded', CAST((SELECT count(*) FROM disease_extract) AS BIGINT)
UNION ALL SELECT 'age_filtered', CAST((SELECT count(*) FROM aged) AS BIGINT)
UNION ALL SELECT 'saved', CAST((SELECT count(*) FROM silver) AS BIGINT)
UNION ALL SELECT 'read_back', CAST((SELECT count(*) FROM silver) AS BIGINT)
