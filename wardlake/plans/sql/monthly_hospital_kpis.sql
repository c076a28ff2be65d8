SELECT hospital_name,
       CAST(date_trunc('month', admission_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(sum(billing_amount) AS DOUBLE) AS revenue,
       CAST(avg(length_of_stay) AS DOUBLE) AS avg_los,
       CAST(sum(billing_amount) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_billing
FROM silver
GROUP BY 1, 2
