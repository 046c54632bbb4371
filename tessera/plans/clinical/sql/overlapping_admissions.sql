SELECT a.patient_id, a.admission_id AS admission_id_a, b.admission_id AS admission_id_b
FROM c_admissions a JOIN c_admissions b
  ON a.patient_id = b.patient_id AND a.admission_id < b.admission_id
WHERE (a.admission_end IS NULL OR a.admission_end > a.admission_start)
  AND (b.admission_end IS NULL OR b.admission_end > b.admission_start)
  AND a.admission_start < coalesce(b.admission_end, TIMESTAMP '9999-12-31 00:00:00')
  AND b.admission_start < coalesce(a.admission_end, TIMESTAMP '9999-12-31 00:00:00')
