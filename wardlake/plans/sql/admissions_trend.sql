SELECT CAST(date_trunc('month', admission_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS admissions
FROM silver
GROUP BY 1
