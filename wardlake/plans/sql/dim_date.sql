SELECT DISTINCT admission_date AS full_date,
       CAST(year(admission_date) AS INTEGER) AS year,
       CAST(month(admission_date) AS INTEGER) AS month,
       CAST(day(admission_date) AS INTEGER) AS day
FROM silver
