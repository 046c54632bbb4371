SELECT l.patient_id, l.admission_id, l.lab_test_id, l.lab_datetime,
       CASE WHEN l.lab_datetime < a.admission_start THEN 'before' ELSE 'after' END AS side
FROM c_labs l JOIN c_admissions a ON a.patient_id = l.patient_id AND a.admission_id = l.admission_id
WHERE l.lab_datetime < a.admission_start
   OR (a.admission_end IS NOT NULL AND l.lab_datetime > a.admission_end)
