SELECT DISTINCT doctor_name FROM silver
