SELECT admission_season, medical_condition,
       CAST(count(*) AS BIGINT) AS cases,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY admission_season) AS DOUBLE) AS share_of_season
FROM silver
GROUP BY 1, 2
