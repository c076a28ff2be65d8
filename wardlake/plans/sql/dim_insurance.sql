SELECT DISTINCT insurance_provider FROM silver
