SELECT CAST(count(*) AS BIGINT) AS total_admissions,
       CAST(sum(billing_amount) AS DOUBLE) AS total_revenue,
       CAST(avg(length_of_stay) AS DOUBLE) AS avg_los,
       CAST(sum(billing_amount) AS DOUBLE) / CAST(nullif(count(*), 0) AS DOUBLE) AS avg_billing,
       CAST(count(DISTINCT hospital_name) AS BIGINT) AS unique_hospitals,
       CAST(count(DISTINCT patient_name) AS BIGINT) AS unique_patients
FROM silver
