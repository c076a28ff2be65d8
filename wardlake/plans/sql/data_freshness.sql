SELECT max(admission_date) AS latest_admission,
       CAST(date_diff('day', max(admission_date), DATE '2025-01-01') AS INTEGER) AS days_stale
FROM silver
