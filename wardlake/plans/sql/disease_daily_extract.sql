-- Uses the rows of disease_snapshot_flatten as "snapshots": the country rows of the latest usable landing
-- (latest fetch, then smallest landing id); the run date defaults to that landing's date.
WITH chosen AS (
  SELECT landing_id FROM disease_payloads
  WHERE http_status = 200 AND coalesce(json_valid(payload), false) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY'
  ORDER BY fetched_at DESC, landing_id
  LIMIT 1
)
SELECT country, cases, deaths, recovered, active, population
FROM snapshots
WHERE landing_id = (SELECT landing_id FROM chosen)
