-- Raw rows minus distinct rows after name cleaning.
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
)
SELECT CAST((SELECT count(*) FROM admissions_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM named) AS d) AS BIGINT) AS duplicate_rows
