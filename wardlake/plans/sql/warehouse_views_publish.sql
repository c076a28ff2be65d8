SELECT 'vw_patients' AS view_name, CAST((SELECT count(*) FROM (SELECT DISTINCT patient_name, age, gender, blood_type, age_group FROM silver) AS v) AS BIGINT) AS row_count
UNION ALL SELECT 'vw_hospitals', CAST((SELECT count(*) FROM (SELECT DISTINCT hospital_name, doctor_name FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'vw_conditions', CAST((SELECT count(*) FROM (SELECT DISTINCT medical_condition, medication_name FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'vw_admissions', CAST((SELECT count(*) FROM silver) AS BIGINT)
UNION ALL SELECT 'vw_early_warning', CAST((SELECT count(DISTINCT medical_condition) FROM silver) AS BIGINT)
UNION ALL SELECT 'vw_epidemic_tracking', CAST((SELECT count(*) FROM (SELECT DISTINCT medical_condition, admission_season FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'dim_patient', CAST((SELECT count(*) FROM (SELECT DISTINCT patient_name, age, gender, age_group, blood_type, length_of_stay FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'dim_doctor', CAST((SELECT count(*) FROM (SELECT DISTINCT doctor_name FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'dim_hospital', CAST((SELECT count(*) FROM (SELECT DISTINCT hospital_name FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'dim_condition', CAST((SELECT count(*) FROM (SELECT DISTINCT medical_condition FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'dim_insurance', CAST((SELECT count(*) FROM (SELECT DISTINCT insurance_provider FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'dim_date', CAST((SELECT count(*) FROM (SELECT DISTINCT admission_date FROM silver) AS v) AS BIGINT)
UNION ALL SELECT 'fact_admissions', CAST((
  SELECT count(*) FROM silver s
  JOIN (SELECT DISTINCT patient_name, age, gender, age_group, blood_type, length_of_stay FROM silver) AS p
    ON s.patient_name = p.patient_name
  WHERE s.doctor_name IS NOT NULL AND s.hospital_name IS NOT NULL) AS BIGINT)
