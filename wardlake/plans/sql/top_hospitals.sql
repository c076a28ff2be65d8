WITH counts AS (
  SELECT hospital_name, CAST(count(*) AS BIGINT) AS admissions
  FROM silver WHERE hospital_name IS NOT NULL GROUP BY hospital_name
)
SELECT CAST(row_number() OVER (ORDER BY admissions DESC, hospital_name) AS INTEGER) AS "rank",
       hospital_name, admissions
FROM counts
ORDER BY "rank"
LIMIT 10
