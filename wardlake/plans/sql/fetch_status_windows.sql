SELECT date_trunc('hour', fetched_at) AS window_start, http_status, CAST(count(*) AS BIGINT) AS landings
FROM disease_payloads
GROUP BY 1, 2
