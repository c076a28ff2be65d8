SELECT medical_condition, CAST(date_trunc('month', admission_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS cases
FROM silver
GROUP BY 1, 2
