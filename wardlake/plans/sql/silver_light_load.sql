-- Light-profile silver: the name title-cased without trimming, whole-row duplicates and rows with any NULL
-- removed, the stay read from ISO calendar dates (NULL when either is not one).
WITH named AS (
  SELECT
    array_to_string(list_transform(string_split(name, ' '),
      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS name,
    age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital, insurance_provider,
    billing_amount, room_number, admission_type, discharge_date, medication, test_results
  FROM admissions_raw
), kept AS (
  SELECT DISTINCT * FROM named
), complete AS (
  SELECT * FROM kept
  WHERE name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL
    AND medical_condition IS NOT NULL AND date_of_admission IS NOT NULL AND doctor IS NOT NULL
    AND hospital IS NOT NULL AND insurance_provider IS NOT NULL AND billing_amount IS NOT NULL
    AND room_number IS NOT NULL AND admission_type IS NOT NULL AND discharge_date IS NOT NULL
    AND medication IS NOT NULL AND test_results IS NOT NULL
)
SELECT *,
  CAST(date_diff('day',
    CASE WHEN regexp_full_match(date_of_admission, '\s*\d{4}-\d{2}-\d{2}([ T].*)?\s*')
         THEN CAST(try_strptime(regexp_extract(date_of_admission, '\d{4}-\d{2}-\d{2}'), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(discharge_date, '\s*\d{4}-\d{2}-\d{2}([ T].*)?\s*')
         THEN CAST(try_strptime(regexp_extract(discharge_date, '\d{4}-\d{2}-\d{2}'), '%Y-%m-%d') AS DATE) END
  ) AS INTEGER) AS Length_of_Stay,
  CASE WHEN age < 35 THEN 'Young' WHEN age < 60 THEN 'Middle' ELSE 'Senior' END AS Age_Group
FROM complete
