SELECT hospital_name,
       CAST(count(DISTINCT doctor_name) AS BIGINT) AS doctors,
       CAST(count(DISTINCT patient_name) AS BIGINT) AS patients,
       CAST(count(DISTINCT doctor_name) AS DOUBLE) / CAST(count(DISTINCT patient_name) AS DOUBLE) AS ratio
FROM silver
WHERE hospital_name IS NOT NULL
GROUP BY hospital_name
