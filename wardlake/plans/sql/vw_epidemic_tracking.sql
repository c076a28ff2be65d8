SELECT medical_condition, admission_season,
       CAST(count(*) AS BIGINT) AS cases_count,
       CAST(avg(length_of_stay) AS DOUBLE) AS avg_stay
FROM silver
GROUP BY medical_condition, admission_season
