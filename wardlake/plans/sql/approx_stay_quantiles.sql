-- Exact quantiles: the stay at 1-based rank ceil(q * n) of each condition's ascending stays.
WITH ranked AS (
  SELECT medical_condition, length_of_stay,
         row_number() OVER (PARTITION BY medical_condition ORDER BY length_of_stay) AS r,
         count(*) OVER (PARTITION BY medical_condition) AS n
  FROM silver
)
SELECT medical_condition,
       CAST(max(n) AS BIGINT) AS admissions,
       CAST(max(CASE WHEN r = greatest(ceil(0.5 * n), 1) THEN length_of_stay END) AS INTEGER) AS p50_stay,
       CAST(max(CASE WHEN r = greatest(ceil(0.9 * n), 1) THEN length_of_stay END) AS INTEGER) AS p90_stay
FROM ranked
GROUP BY medical_condition
