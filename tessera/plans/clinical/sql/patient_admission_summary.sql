SELECT p.patient_id, coalesce(a.n, 0) AS n_admissions, a.first_start, a.last_start,
       a.total_stay_days, coalesce(l.n, 0) AS n_lab_results
FROM c_patients p
LEFT JOIN (SELECT patient_id, count(*) AS n, min(admission_start) AS first_start,
                  max(admission_start) AS last_start, sum(stay_days) AS total_stay_days
           FROM c_stays GROUP BY 1) a ON a.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, count(*) AS n FROM c_labs GROUP BY 1) l
  ON l.patient_id = p.patient_id
