-- The eleven clinical tables built from the four staging tables into an
-- empty warehouse, as DuckDB common table expressions (c_genders, c_races,
-- c_marital_statuses, c_languages, c_lab_units, c_lab_tests,
-- c_diagnosis_codes, c_patients, c_admissions, c_diagnoses, c_labs) and the
-- classified staging rows (c_p_rows, c_a_rows, c_d_rows, c_l_rows).
WITH c_p_rows AS (
  SELECT *,
    CASE WHEN NOT (PatientPopulationPercentageBelowPoverty IS NULL
                   OR PatientPopulationPercentageBelowPoverty = ''
                   OR regexp_full_match(PatientPopulationPercentageBelowPoverty,
                                        '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'))
           THEN 'bad_poverty'
         WHEN PatientDateOfBirth IS NULL THEN 'missing_birth' END AS reason
  FROM stage_patients
), c_labels AS (
  SELECT 'genders' AS lookup, PatientGender AS label FROM stage_patients
  UNION SELECT 'races', PatientRace FROM stage_patients
  UNION SELECT 'marital_statuses', PatientMaritalStatus FROM stage_patients
  UNION SELECT 'languages', PatientLanguage FROM stage_patients
  UNION SELECT 'lab_units', LabUnits FROM stage_labs
), c_numbered AS (
  SELECT lookup, label,
         CAST(row_number() OVER (PARTITION BY lookup ORDER BY label) AS INTEGER) AS id
  FROM c_labels WHERE label IS NOT NULL AND label <> ''
), c_genders AS (
  SELECT id AS gender_id, label AS gender_desc FROM c_numbered WHERE lookup = 'genders'
), c_races AS (
  SELECT id AS race_id, label AS race_desc FROM c_numbered WHERE lookup = 'races'
), c_marital_statuses AS (
  SELECT id AS marital_status_id, label AS marital_status_desc FROM c_numbered
  WHERE lookup = 'marital_statuses'
), c_languages AS (
  SELECT id AS language_id, label AS language_desc FROM c_numbered WHERE lookup = 'languages'
), c_lab_units AS (
  SELECT id AS unit_id, label AS unit_string FROM c_numbered WHERE lookup = 'lab_units'
), c_lab_tests AS (
  SELECT CAST(row_number() OVER (ORDER BY t.LabName) AS INTEGER) AS lab_test_id,
         t.LabName AS lab_name, u.unit_id
  FROM (SELECT LabName, min(LabUnits) AS unit FROM stage_labs
        WHERE LabName IS NOT NULL AND LabName <> '' AND LabUnits IS NOT NULL AND LabUnits <> ''
        GROUP BY LabName) t
  JOIN c_lab_units u ON u.unit_string = t.unit
), c_diagnosis_codes AS (
  SELECT PrimaryDiagnosisCode AS diagnosis_code,
         min(coalesce(PrimaryDiagnosisDescription, '')) AS diagnosis_description
  FROM stage_diagnoses WHERE PrimaryDiagnosisCode IS NOT NULL AND PrimaryDiagnosisCode <> ''
  GROUP BY 1
), c_patients AS (
  SELECT p.PatientID AS patient_id, g.gender_id AS patient_gender,
         p.PatientDateOfBirth AS patient_dob, r.race_id AS patient_race,
         m.marital_status_id AS patient_marital_status, l.language_id AS patient_language,
         CAST(nullif(p.PatientPopulationPercentageBelowPoverty, '') AS FLOAT)
           AS patient_population_pct_below_poverty
  FROM (SELECT DISTINCT ON (PatientID) * FROM c_p_rows WHERE reason IS NULL
        ORDER BY PatientID, src_file, PatientGender NULLS FIRST,
                 PatientDateOfBirth NULLS FIRST, PatientRace NULLS FIRST,
                 PatientMaritalStatus NULLS FIRST, PatientLanguage NULLS FIRST,
                 PatientPopulationPercentageBelowPoverty NULLS FIRST) p
  LEFT JOIN c_genders g ON g.gender_desc = p.PatientGender
  LEFT JOIN c_races r ON r.race_desc = p.PatientRace
  LEFT JOIN c_marital_statuses m ON m.marital_status_desc = p.PatientMaritalStatus
  LEFT JOIN c_languages l ON l.language_desc = p.PatientLanguage
), c_a_rows AS (
  SELECT a.*,
    CASE WHEN regexp_full_match(coalesce(AdmissionID, 'x'), '\s*[+-]?[0-9]+\s*')
              AND try_cast(trim(AdmissionID) AS INTEGER) IS NOT NULL
         THEN CAST(trim(AdmissionID) AS INTEGER) END AS admission_id
  FROM stage_admissions a
), c_a_checked AS (
  SELECT r.*,
    CASE WHEN r.admission_id IS NULL THEN 'bad_admission_id'
         WHEN r.PatientID NOT IN (SELECT patient_id FROM c_patients) THEN 'unknown_patient'
         WHEN r.AdmissionStartDate IS NULL THEN 'missing_start' END AS reason
  FROM c_a_rows r
), c_admissions AS (
  SELECT PatientID AS patient_id, admission_id, AdmissionStartDate AS admission_start,
         AdmissionEndDate AS admission_end
  FROM (SELECT DISTINCT ON (PatientID, admission_id) * FROM c_a_checked WHERE reason IS NULL
        ORDER BY PatientID, admission_id, src_file, AdmissionStartDate NULLS FIRST,
                 AdmissionEndDate NULLS FIRST)
), c_d_rows AS (
  SELECT d.*, a.admission_start IS NOT NULL AS known,
    CASE WHEN a.admission_start IS NULL THEN 'unknown_admission' END AS reason
  FROM (SELECT *,
          CASE WHEN regexp_full_match(coalesce(AdmissionID, 'x'), '\s*[+-]?[0-9]+\s*')
                    AND try_cast(trim(AdmissionID) AS INTEGER) IS NOT NULL
               THEN CAST(trim(AdmissionID) AS INTEGER) END AS admission_id
        FROM stage_diagnoses
        WHERE PrimaryDiagnosisCode IS NOT NULL AND PrimaryDiagnosisCode <> '') d
  LEFT JOIN c_admissions a ON a.patient_id = d.PatientID AND a.admission_id = d.admission_id
), c_diagnoses AS (
  SELECT PatientID AS patient_id, admission_id, PrimaryDiagnosisCode AS diagnosis_code
  FROM (SELECT DISTINCT ON (PatientID, admission_id) * FROM c_d_rows WHERE reason IS NULL
        ORDER BY PatientID, admission_id, src_file, PrimaryDiagnosisCode)
), c_l_rows AS (
  SELECT l.*, t.lab_test_id,
    CASE WHEN a.admission_start IS NULL THEN 'unknown_admission'
         WHEN NOT (l.LabValue IS NULL OR l.LabValue = ''
                   OR regexp_full_match(l.LabValue,
                                        '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'))
           THEN 'bad_lab_value'
         WHEN l.LabDateTime IS NULL THEN 'missing_time' END AS reason
  FROM (SELECT *,
          CASE WHEN regexp_full_match(coalesce(AdmissionID, 'x'), '\s*[+-]?[0-9]+\s*')
                    AND try_cast(trim(AdmissionID) AS INTEGER) IS NOT NULL
               THEN CAST(trim(AdmissionID) AS INTEGER) END AS admission_id
        FROM stage_labs) l
  JOIN c_lab_tests t ON t.lab_name = l.LabName
  LEFT JOIN c_admissions a ON a.patient_id = l.PatientID AND a.admission_id = l.admission_id
), c_labs AS (
  SELECT PatientID AS patient_id, admission_id, lab_test_id, lab_value,
         LabDateTime AS lab_datetime
  FROM (SELECT DISTINCT ON (PatientID, admission_id, lab_test_id, LabDateTime) *,
               CAST(nullif(trim(LabValue), '') AS FLOAT) AS lab_value
        FROM c_l_rows WHERE reason IS NULL
        ORDER BY PatientID, admission_id, lab_test_id, LabDateTime, src_file,
                 CAST(nullif(trim(LabValue), '') AS FLOAT) NULLS FIRST)
), c_stays AS (
  SELECT *, CAST(date_diff('microsecond', admission_start, admission_end) AS DOUBLE)
              / 86400000000.0 AS stay_days
  FROM c_admissions
)
