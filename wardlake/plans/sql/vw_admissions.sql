SELECT patient_name, hospital_name, medical_condition, admission_date, discharge_date, length_of_stay,
       billing_amount, admission_type, test_results, insurance_provider, admission_season
FROM silver
