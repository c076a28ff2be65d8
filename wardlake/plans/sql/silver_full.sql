-- Full-profile silver in DuckDB: the reference the Spark cleaning is compared with.
-- Spark's initcap (first letter of each U+0020-separated word upper, the rest lower) is spelled out with
-- string_split; dates must be wholly a real date in the chosen pattern.
WITH named AS (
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
), kept AS (
  SELECT DISTINCT * FROM named
), usable AS (
  SELECT * FROM kept
  WHERE patient_name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
    AND admission_date IS NOT NULL AND discharge_date IS NOT NULL
    AND age BETWEEN 0 AND 120
), pattern AS (
  SELECT CASE
    WHEN EXISTS (SELECT 1 FROM usable WHERE regexp_full_match(admission_date, '\d{4}-\d{2}-\d{2}')
                 AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL) THEN 1
    WHEN EXISTS (SELECT 1 FROM usable WHERE regexp_full_match(admission_date, '\d{2}/\d{2}/\d{4}')
                 AND try_strptime(admission_date, '%m/%d/%Y') IS NOT NULL) THEN 2
    WHEN EXISTS (SELECT 1 FROM usable WHERE regexp_full_match(admission_date, '\d{2}/\d{2}/\d{4}')
                 AND try_strptime(admission_date, '%d/%m/%Y') IS NOT NULL) THEN 3
    ELSE 1 END AS p
), parsed AS (
  SELECT u.*,
    CASE WHEN p = 1 AND regexp_full_match(u.admission_date, '\d{4}-\d{2}-\d{2}')
           THEN CAST(try_strptime(u.admission_date, '%Y-%m-%d') AS DATE)
         WHEN p = 2 AND regexp_full_match(u.admission_date, '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(u.admission_date, '%m/%d/%Y') AS DATE)
         WHEN p = 3 AND regexp_full_match(u.admission_date, '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(u.admission_date, '%d/%m/%Y') AS DATE) END AS adm,
    CASE WHEN p = 1 AND regexp_full_match(u.discharge_date, '\d{4}-\d{2}-\d{2}')
           THEN CAST(try_strptime(u.discharge_date, '%Y-%m-%d') AS DATE)
         WHEN p = 2 AND regexp_full_match(u.discharge_date, '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(u.discharge_date, '%m/%d/%Y') AS DATE)
         WHEN p = 3 AND regexp_full_match(u.discharge_date, '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(u.discharge_date, '%d/%m/%Y') AS DATE) END AS dis
  FROM usable u, pattern
)
SELECT
  patient_name, age, gender,
  coalesce(blood_type, 'Unknown') AS blood_type,
  coalesce(medical_condition, 'Unknown') AS medical_condition,
  adm AS admission_date, doctor_name, hospital_name,
  coalesce(insurance_provider, 'Not Specified') AS insurance_provider,
  billing_amount, room_number,
  coalesce(admission_type, 'Standard') AS admission_type,
  dis AS discharge_date,
  coalesce(medication_name, 'Not Prescribed') AS medication_name,
  coalesce(test_results, 'Pending') AS test_results,
  CAST(date_diff('day', adm, dis) AS INTEGER) AS length_of_stay,
  CASE WHEN age < 18 THEN 'Child' WHEN age < 35 THEN 'Young_Adult' WHEN age < 50 THEN 'Adult'
       WHEN age < 65 THEN 'Middle_Age' ELSE 'Senior' END AS age_group,
  CASE WHEN month(adm) IN (12, 1, 2) THEN 'Winter' WHEN month(adm) IN (3, 4, 5) THEN 'Spring'
       WHEN month(adm) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS admission_season
FROM parsed
WHERE adm IS NOT NULL AND dis IS NOT NULL AND date_diff('day', adm, dis) >= 0
