SELECT patient_name, doctor_name, hospital_name, medical_condition, insurance_provider, admission_date,
       billing_amount, length_of_stay
FROM silver
WHERE doctor_name IS NOT NULL AND hospital_name IS NOT NULL
