SELECT a.patient_id, a.admission_id,
       CAST(year(a.admission_start) - year(p.patient_dob)
            - CASE WHEN (month(a.admission_start), day(a.admission_start),
                         epoch_us(a.admission_start) - epoch_us(date_trunc('day', a.admission_start)))
                      < (month(p.patient_dob), day(p.patient_dob),
                         epoch_us(p.patient_dob) - epoch_us(date_trunc('day', p.patient_dob)))
                   THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM c_admissions a JOIN c_patients p ON p.patient_id = a.patient_id
