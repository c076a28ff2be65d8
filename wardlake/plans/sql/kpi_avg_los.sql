SELECT CAST(avg(length_of_stay) AS DOUBLE) AS avg_los FROM silver
