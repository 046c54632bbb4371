SELECT patient_id, admission_id, lab_test_id, max(lab_datetime) AS latest_datetime,
       arg_max({'v': lab_value}, lab_datetime).v AS latest_value, count(*) AS n_results
FROM c_labs GROUP BY 1, 2, 3
