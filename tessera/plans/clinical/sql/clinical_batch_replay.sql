, c_seen AS (
  SELECT lookup, label, min(d) AS first_date FROM (
    SELECT 'genders' AS lookup, PatientGender AS label, regexp_extract(src_file, '([0-9]{8})', 1) AS d FROM stage_patients
    UNION ALL SELECT 'races', PatientRace, regexp_extract(src_file, '([0-9]{8})', 1) FROM stage_patients
    UNION ALL SELECT 'marital_statuses', PatientMaritalStatus, regexp_extract(src_file, '([0-9]{8})', 1) FROM stage_patients
    UNION ALL SELECT 'languages', PatientLanguage, regexp_extract(src_file, '([0-9]{8})', 1) FROM stage_patients
    UNION ALL SELECT 'lab_units', LabUnits, regexp_extract(src_file, '([0-9]{8})', 1) FROM stage_labs
    UNION ALL SELECT 'lab_tests', LabName, regexp_extract(src_file, '([0-9]{8})', 1) FROM stage_labs
      WHERE LabUnits IS NOT NULL AND LabUnits <> ''
  ) WHERE label IS NOT NULL AND label <> '' GROUP BY 1, 2
)
SELECT lookup, label,
       CAST(row_number() OVER (PARTITION BY lookup ORDER BY first_date, label) AS INTEGER) AS id
FROM c_seen
