SELECT medical_condition,
       CAST(count(*) AS BIGINT) AS total_cases,
       CAST(avg(billing_amount) AS DOUBLE) AS avg_cost,
       CAST(avg(length_of_stay) AS DOUBLE) AS avg_stay,
       CASE WHEN count(*) > 5000 THEN 'High Risk' WHEN count(*) > 2000 THEN 'Warning' ELSE 'Normal' END AS warning_level
FROM silver
GROUP BY medical_condition
ORDER BY total_cases DESC, medical_condition
