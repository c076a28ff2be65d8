SELECT hospital_name,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(sum(billing_amount) AS DOUBLE) AS revenue,
       CAST(avg(length_of_stay) AS DOUBLE) AS avg_los,
       CAST(sum(billing_amount) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_billing,
       CAST(count(DISTINCT doctor_name) AS BIGINT) AS doctors,
       CAST(count(DISTINCT patient_name) AS BIGINT) AS patients,
       CAST(count(DISTINCT doctor_name) AS DOUBLE) / CAST(count(DISTINCT patient_name) AS DOUBLE) AS doctor_patient_ratio
FROM silver
WHERE hospital_name IS NOT NULL
GROUP BY hospital_name
