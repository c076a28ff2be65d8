SELECT CAST(count(DISTINCT patient_name) AS BIGINT) AS unique_patients FROM silver
