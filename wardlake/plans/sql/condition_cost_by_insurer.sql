SELECT medical_condition, insurance_provider,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(avg(billing_amount) AS DOUBLE) AS avg_cost,
       CAST(avg(length_of_stay) AS DOUBLE) AS avg_los
FROM silver
GROUP BY 1, 2
