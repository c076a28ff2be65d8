SELECT CAST(avg(billing_amount) AS DOUBLE) AS avg_cost FROM silver
