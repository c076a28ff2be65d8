-- Uses the rows of disease_snapshot_flatten as "snapshots": records of the latest daily extract, plus the header.
WITH chosen AS (
  SELECT landing_id FROM disease_payloads
  WHERE http_status = 200 AND coalesce(json_valid(payload), false)
    AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY'
  ORDER BY fetched_at DESC, landing_id
  LIMIT 1
)
SELECT CAST(count(*) AS BIGINT) AS data_rows, CAST(count(*) + 1 AS BIGINT) AS rows_with_header
FROM snapshots
WHERE landing_id = (SELECT landing_id FROM chosen)
