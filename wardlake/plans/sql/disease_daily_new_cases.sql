-- Uses the rows of disease_snapshot_flatten as "snapshots".
WITH history AS (
  SELECT country, CAST(fetched_at AS DATE) AS snapshot_date, cases
  FROM (
    SELECT *, row_number() OVER (PARTITION BY country, CAST(fetched_at AS DATE)
                                 ORDER BY fetched_at DESC, landing_id DESC, position DESC) AS rn
    FROM snapshots
    WHERE country IS NOT NULL
  ) AS ranked
  WHERE rn = 1
)
SELECT country, snapshot_date, cases,
       cases - lag(cases) OVER (PARTITION BY country ORDER BY snapshot_date) AS new_cases
FROM history
