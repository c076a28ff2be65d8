SELECT DISTINCT medical_condition FROM silver
