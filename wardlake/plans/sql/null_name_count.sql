SELECT CAST(count(*) AS BIGINT) AS null_names
FROM (SELECT DISTINCT patient_name, age, gender, blood_type, age_group FROM silver) AS p
WHERE patient_name IS NULL
