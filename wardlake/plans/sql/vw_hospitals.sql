SELECT DISTINCT hospital_name, doctor_name FROM silver
