-- The cut-off of a condition is the stay at 1-based rank ceil(0.99 n) of its ascending stays.
WITH ranked AS (
  SELECT medical_condition, length_of_stay,
         row_number() OVER (PARTITION BY medical_condition ORDER BY length_of_stay) AS r,
         count(*) OVER (PARTITION BY medical_condition) AS n
  FROM silver
), cutoffs AS (
  SELECT medical_condition, max(CASE WHEN r = greatest(ceil(0.99 * n), 1) THEN length_of_stay END) AS cutoff
  FROM ranked GROUP BY medical_condition
)
SELECT s.hospital_name,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) FILTER (WHERE s.length_of_stay > c.cutoff) AS BIGINT) AS long_stays,
       CAST(count(*) FILTER (WHERE s.length_of_stay > c.cutoff) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS long_stay_share
FROM silver s JOIN cutoffs c ON s.medical_condition = c.medical_condition
WHERE s.hospital_name IS NOT NULL
GROUP BY s.hospital_name
