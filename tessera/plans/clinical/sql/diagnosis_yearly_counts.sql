, c_dy AS (
  SELECT CAST(year(s.admission_start) AS INTEGER) AS year, d.diagnosis_code, count(*) AS n_admissions
  FROM c_diagnoses d JOIN c_admissions s
    ON s.patient_id = d.patient_id AND s.admission_id = d.admission_id
  GROUP BY 1, 2
)
SELECT year, diagnosis_code, n_admissions,
       CAST(row_number() OVER (PARTITION BY year ORDER BY n_admissions DESC, diagnosis_code)
            AS INTEGER) AS rank
FROM c_dy
