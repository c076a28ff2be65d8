SELECT DISTINCT hospital_name FROM silver
