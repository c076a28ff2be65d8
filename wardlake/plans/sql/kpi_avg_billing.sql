SELECT CAST(sum(billing_amount) AS DOUBLE) / CAST(nullif(count(*), 0) AS DOUBLE) AS avg_billing FROM silver
