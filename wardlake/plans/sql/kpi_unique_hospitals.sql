SELECT CAST(count(DISTINCT hospital_name) AS BIGINT) AS unique_hospitals FROM silver
