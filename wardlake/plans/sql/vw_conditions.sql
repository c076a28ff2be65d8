SELECT DISTINCT medical_condition, medication_name FROM silver
