SELECT lab_test_id, CAST(count(DISTINCT patient_id) AS DOUBLE) AS approx_patients
FROM c_labs GROUP BY 1
