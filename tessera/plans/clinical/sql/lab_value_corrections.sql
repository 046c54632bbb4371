, v_last AS (
  SELECT DISTINCT ON (PatientID, admission_id, lab_test_id, LabDateTime) PatientID AS patient_id, admission_id,
         lab_test_id, LabDateTime AS lab_datetime, v AS latest_value, src_file AS latest_file, first_file
  FROM (SELECT *, CAST(nullif(trim(LabValue), '') AS FLOAT) AS v,
               min(src_file) OVER (PARTITION BY PatientID, admission_id, lab_test_id, LabDateTime) AS first_file
        FROM c_l_rows WHERE reason IS NULL)
  ORDER BY PatientID, admission_id, lab_test_id, LabDateTime, src_file DESC, v DESC NULLS LAST
)
SELECT patient_id, admission_id, lab_test_id, lab_datetime, s.lab_value AS stored_value, latest_value, latest_file
FROM v_last JOIN c_labs s USING (patient_id, admission_id, lab_test_id, lab_datetime)
WHERE latest_file > first_file AND s.lab_value IS DISTINCT FROM latest_value
