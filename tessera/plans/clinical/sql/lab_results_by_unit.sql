, u_results AS (
  SELECT DISTINCT ON (LabName, unit, PatientID, admission_id, LabDateTime) LabName AS lab_name, unit, v
  FROM (SELECT *, nullif(LabUnits, '') AS unit, CAST(nullif(trim(LabValue), '') AS FLOAT) AS v
        FROM c_l_rows WHERE reason IS NULL)
  ORDER BY LabName, unit, PatientID, admission_id, LabDateTime, src_file, v NULLS LAST
)
SELECT lab_name, unit, count(*) AS n_results, count(v) AS n_values, CAST(min(v) AS DOUBLE) AS min_value,
       CAST(max(v) AS DOUBLE) AS max_value, avg(CAST(v AS DOUBLE)) AS mean_value
FROM u_results GROUP BY lab_name, unit
