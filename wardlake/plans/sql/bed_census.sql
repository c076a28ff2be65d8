-- Brute force: every night of every stay, then counted.
SELECT hospital_name, CAST(night AS DATE) AS night, CAST(count(*) AS BIGINT) AS occupied
FROM (
  SELECT hospital_name, unnest(generate_series(CAST(admission_date AS TIMESTAMP),
                                               CAST(discharge_date - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS night
  FROM silver
  WHERE hospital_name IS NOT NULL AND discharge_date > admission_date
) AS nights
GROUP BY 1, 2
