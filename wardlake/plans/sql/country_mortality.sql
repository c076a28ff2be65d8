SELECT country, cases, deaths,
       CASE WHEN cases = 0 THEN NULL ELSE CAST(deaths AS DOUBLE) / CAST(cases AS DOUBLE) END AS case_fatality,
       CASE WHEN population = 0 THEN NULL ELSE CAST(deaths AS DOUBLE) * 1000000.0 / CAST(population AS DOUBLE) END AS deaths_per_million
FROM (SELECT DISTINCT * FROM disease_extract WHERE country IS NOT NULL) AS e
