-- Admission texts that are wholly a real date in each pattern, among deduplicated rows passing the required and age rules.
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
), usable AS (
  SELECT * FROM (SELECT DISTINCT * FROM named) AS d
  WHERE patient_name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
    AND admission_date IS NOT NULL AND discharge_date IS NOT NULL AND age BETWEEN 0 AND 120
), hits AS (
  SELECT 0 AS o, 'yyyy-MM-dd' AS format,
         count(*) FILTER (WHERE regexp_full_match(admission_date, '\d{4}-\d{2}-\d{2}')
                          AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL) AS hits FROM usable
  UNION ALL
  SELECT 1, 'MM/dd/yyyy', count(*) FILTER (WHERE regexp_full_match(admission_date, '\d{2}/\d{2}/\d{4}')
                          AND try_strptime(admission_date, '%m/%d/%Y') IS NOT NULL) FROM usable
  UNION ALL
  SELECT 2, 'dd/MM/yyyy', count(*) FILTER (WHERE regexp_full_match(admission_date, '\d{2}/\d{2}/\d{4}')
                          AND try_strptime(admission_date, '%d/%m/%Y') IS NOT NULL) FROM usable
)
SELECT format, CAST(hits AS BIGINT) AS hits,
       o = coalesce((SELECT min(o) FROM hits WHERE hits > 0), 0) AS chosen
FROM hits
