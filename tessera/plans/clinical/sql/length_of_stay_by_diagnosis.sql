SELECT d.diagnosis_code, c.diagnosis_description, count(*) AS n_admissions,
       count(s.admission_end) AS n_closed, avg(s.stay_days) AS avg_stay_days
FROM c_diagnoses d JOIN c_stays s ON s.patient_id = d.patient_id AND s.admission_id = d.admission_id
LEFT JOIN c_diagnosis_codes c ON c.diagnosis_code = d.diagnosis_code
GROUP BY d.diagnosis_code, c.diagnosis_description
