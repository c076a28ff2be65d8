SELECT CAST(count(*) AS BIGINT) AS total_patients
FROM (SELECT DISTINCT patient_name, age, gender, blood_type, age_group FROM silver) AS p
