SELECT medical_condition, CAST(count(*) AS BIGINT) AS cases
FROM silver
GROUP BY medical_condition
ORDER BY cases DESC, medical_condition
