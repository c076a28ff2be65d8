SELECT admission_date, hospital_name, CAST(count(*) AS BIGINT) AS admissions
FROM silver
GROUP BY 1, 2
