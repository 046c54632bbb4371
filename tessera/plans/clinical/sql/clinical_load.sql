SELECT 'genders' AS table_name, count(*) AS row_count FROM c_genders
UNION ALL SELECT 'races', count(*) FROM c_races
UNION ALL SELECT 'marital_statuses', count(*) FROM c_marital_statuses
UNION ALL SELECT 'languages', count(*) FROM c_languages
UNION ALL SELECT 'lab_units', count(*) FROM c_lab_units
UNION ALL SELECT 'lab_tests', count(*) FROM c_lab_tests
UNION ALL SELECT 'diagnosis_codes', count(*) FROM c_diagnosis_codes
UNION ALL SELECT 'patients', count(*) FROM c_patients
UNION ALL SELECT 'admissions', count(*) FROM c_admissions
UNION ALL SELECT 'admission_primary_diagnoses', count(*) FROM c_diagnoses
UNION ALL SELECT 'admission_lab_results', count(*) FROM c_labs
