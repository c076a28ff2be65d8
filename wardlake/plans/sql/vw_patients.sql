SELECT DISTINCT patient_name, age, gender, blood_type, age_group FROM silver
