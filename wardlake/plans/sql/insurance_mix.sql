SELECT insurance_provider,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(sum(billing_amount) AS DOUBLE) AS revenue,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM silver
GROUP BY insurance_provider
