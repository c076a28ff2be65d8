-- Rows removed by each rule of the full profile, step by step.
WITH named AS (
  SELECT
    array_to_string(list_transform(string_split(trim(name, ' '), ' '),
      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS patient_name,
    age, gender, blood_type, medical_condition, date_of_admission AS admission_date,
    array_to_string(list_transform(string_split(trim(doctor, ' '), ' '),
      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS doctor_name,
    array_to_string(list_transform(string_split(trim(hospital, ' '), ' '),
      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS hospital_name,
    insurance_provider, billing_amount, room_number, admission_type, discharge_date,
    medication AS medication_name, test_results
  FROM admissions_raw
), kept AS (
  SELECT DISTINCT * FROM named
), required AS (
  SELECT * FROM kept
  WHERE patient_name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
    AND admission_date IS NOT NULL AND discharge_date IS NOT NULL
), aged AS (
  SELECT * FROM required WHERE age BETWEEN 0 AND 120
), pattern AS (
  SELECT CASE
    WHEN EXISTS (SELECT 1 FROM aged WHERE regexp_full_match(admission_date, '\d{4}-\d{2}-\d{2}')
                 AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL) THEN 1
    WHEN EXISTS (SELECT 1 FROM aged WHERE regexp_full_match(admission_date, '\d{2}/\d{2}/\d{4}')
                 AND try_strptime(admission_date, '%m/%d/%Y') IS NOT NULL) THEN 2
    WHEN EXISTS (SELECT 1 FROM aged WHERE regexp_full_match(admission_date, '\d{2}/\d{2}/\d{4}')
                 AND try_strptime(admission_date, '%d/%m/%Y') IS NOT NULL) THEN 3
    ELSE 1 END AS p
), parsed AS (
  SELECT
    CASE WHEN p = 1 AND regexp_full_match(a.admission_date, '\d{4}-\d{2}-\d{2}')
           THEN CAST(try_strptime(a.admission_date, '%Y-%m-%d') AS DATE)
         WHEN p = 2 AND regexp_full_match(a.admission_date, '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(a.admission_date, '%m/%d/%Y') AS DATE)
         WHEN p = 3 AND regexp_full_match(a.admission_date, '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(a.admission_date, '%d/%m/%Y') AS DATE) END AS adm,
    CASE WHEN p = 1 AND regexp_full_match(a.discharge_date, '\d{4}-\d{2}-\d{2}')
           THEN CAST(try_strptime(a.discharge_date, '%Y-%m-%d') AS DATE)
         WHEN p = 2 AND regexp_full_match(a.discharge_date, '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(a.discharge_date, '%m/%d/%Y') AS DATE)
         WHEN p = 3 AND regexp_full_match(a.discharge_date, '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(a.discharge_date, '%d/%m/%Y') AS DATE) END AS dis
  FROM aged a, pattern
), dated AS (
  SELECT * FROM parsed WHERE adm IS NOT NULL AND dis IS NOT NULL
), stayed AS (
  SELECT * FROM dated WHERE date_diff('day', adm, dis) >= 0
)
SELECT 'duplicate' AS rule, CAST((SELECT count(*) FROM admissions_raw) - (SELECT count(*) FROM kept) AS BIGINT) AS rows
UNION ALL SELECT 'missing_required', CAST((SELECT count(*) FROM kept) - (SELECT count(*) FROM required) AS BIGINT)
UNION ALL SELECT 'age_out_of_range', CAST((SELECT count(*) FROM required) - (SELECT count(*) FROM aged) AS BIGINT)
UNION ALL SELECT 'bad_date', CAST((SELECT count(*) FROM aged) - (SELECT count(*) FROM dated) AS BIGINT)
UNION ALL SELECT 'negative_stay', CAST((SELECT count(*) FROM dated) - (SELECT count(*) FROM stayed) AS BIGINT)
UNION ALL SELECT 'kept', CAST((SELECT count(*) FROM stayed) AS BIGINT)
