SELECT CAST(sum(billing_amount) AS DOUBLE) AS total_revenue FROM silver
