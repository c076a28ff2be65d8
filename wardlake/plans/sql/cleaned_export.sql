SELECT 'csv' AS format, CAST(count(*) AS BIGINT) AS row_count FROM silver
UNION ALL
SELECT 'parquet' AS format, CAST(count(*) AS BIGINT) AS row_count FROM silver
