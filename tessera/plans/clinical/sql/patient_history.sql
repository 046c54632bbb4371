, h_rows AS (
  SELECT PatientID AS patient_id, CAST(strptime(regexp_extract(src_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS valid_from,
         nullif(PatientGender, '') AS gender, PatientDateOfBirth AS date_of_birth, nullif(PatientRace, '') AS race,
         nullif(PatientMaritalStatus, '') AS marital_status, nullif(PatientLanguage, '') AS language,
         CAST(nullif(PatientPopulationPercentageBelowPoverty, '') AS FLOAT) AS pct_below_poverty
  FROM c_p_rows WHERE reason IS NULL
), h_days AS (
  SELECT DISTINCT ON (patient_id, valid_from) *,
         concat_ws('|', coalesce(gender, '~'), date_of_birth, coalesce(race, '~'), coalesce(marital_status, '~'),
                   coalesce(language, '~'), coalesce(CAST(pct_below_poverty AS VARCHAR), '~')) AS record
  FROM h_rows
  ORDER BY patient_id, valid_from, gender NULLS FIRST, date_of_birth, race NULLS FIRST, marital_status NULLS FIRST,
           language NULLS FIRST, pct_below_poverty NULLS FIRST
), h_versions AS (
  SELECT * FROM h_days
  QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY patient_id ORDER BY valid_from)
)
SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       gender, date_of_birth, race, marital_status, language, pct_below_poverty
FROM h_versions WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from)
