-- Uses the rows of disease_snapshot_flatten as "snapshots".
SELECT country, snapshot_date, fetched_at, cases, deaths, recovered, active, population
FROM (
  SELECT *, CAST(fetched_at AS DATE) AS snapshot_date,
         row_number() OVER (PARTITION BY country, CAST(fetched_at AS DATE)
                            ORDER BY fetched_at DESC, landing_id DESC, position DESC) AS rn
  FROM snapshots
  WHERE country IS NOT NULL
) AS ranked
WHERE rn = 1
