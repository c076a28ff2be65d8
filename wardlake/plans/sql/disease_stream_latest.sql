-- Uses the rows of disease_snapshot_flatten as "snapshots".
SELECT country, fetched_at, cases, deaths, recovered, active, population
FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY fetched_at DESC, landing_id DESC, position DESC) AS rn
  FROM snapshots
  WHERE country IS NOT NULL
) AS ranked
WHERE rn = 1
