-- Pairwise: an admission is a readmission when an earlier admission of the same linked patient was
-- discharged on or before its day and at most 30 days before it.
WITH born AS (
  SELECT *, CAST(year(admission_date) - age AS INTEGER) AS birth_year FROM silver
), years AS (
  SELECT DISTINCT patient_name, gender, blood_type, birth_year FROM born
), marked AS (
  SELECT *, CASE WHEN lag(birth_year) OVER w IS NULL OR birth_year - lag(birth_year) OVER w > 1 THEN 1 ELSE 0 END AS s
  FROM years
  WINDOW w AS (PARTITION BY patient_name, gender, blood_type ORDER BY birth_year)
), grouped AS (
  SELECT *, sum(s) OVER (PARTITION BY patient_name, gender, blood_type ORDER BY birth_year
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM marked
), mapping AS (
  SELECT patient_name, gender, blood_type, birth_year,
         min(birth_year) OVER (PARTITION BY patient_name, gender, blood_type, g) AS pid
  FROM grouped
), linked AS (
  SELECT b.*, m.pid FROM born b JOIN mapping m USING (patient_name, gender, blood_type, birth_year)
), flags AS (
  SELECT a.hospital_name,
         EXISTS (SELECT 1 FROM linked p
                 WHERE p.patient_name = a.patient_name AND p.gender = a.gender AND p.blood_type = a.blood_type
                   AND p.pid = a.pid AND p.admission_date < a.admission_date
                   AND p.discharge_date <= a.admission_date
                   AND date_diff('day', p.discharge_date, a.admission_date) <= 30) AS r
  FROM linked a
  WHERE a.hospital_name IS NOT NULL
)
SELECT hospital_name,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) FILTER (WHERE r) AS BIGINT) AS readmissions,
       CAST(count(*) FILTER (WHERE r) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS readmission_rate
FROM flags
GROUP BY hospital_name
