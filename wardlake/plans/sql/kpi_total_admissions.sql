SELECT CAST(count(*) AS BIGINT) AS total_admissions FROM silver
