-- Maximal chains of birth years with steps of at most one year, per name, gender and blood type.
WITH born AS (
  SELECT patient_name, gender, blood_type, CAST(year(admission_date) - age AS INTEGER) AS birth_year FROM silver
), years AS (
  SELECT patient_name, gender, blood_type, birth_year, count(*) AS n
  FROM born GROUP BY 1, 2, 3, 4
), marked AS (
  SELECT *, CASE WHEN birth_year - lag(birth_year) OVER w > 1 OR lag(birth_year) OVER w IS NULL THEN 1 ELSE 0 END AS s
  FROM years
  WINDOW w AS (PARTITION BY patient_name, gender, blood_type ORDER BY birth_year)
), grouped AS (
  SELECT *, sum(s) OVER (PARTITION BY patient_name, gender, blood_type ORDER BY birth_year
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM marked
)
SELECT patient_name, gender, blood_type,
       CAST(min(birth_year) AS INTEGER) AS first_birth_year,
       CAST(max(birth_year) AS INTEGER) AS last_birth_year,
       CAST(sum(n) AS BIGINT) AS admissions
FROM grouped
GROUP BY patient_name, gender, blood_type, g
