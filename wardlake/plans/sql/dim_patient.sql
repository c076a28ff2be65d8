SELECT DISTINCT patient_name, age, gender, age_group, blood_type, length_of_stay FROM silver
