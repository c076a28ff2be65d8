SELECT age_group, gender,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM silver
GROUP BY 1, 2
