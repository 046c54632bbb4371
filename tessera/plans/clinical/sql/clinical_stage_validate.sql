SELECT 'stage_patients' AS stage_table, reason, count(*) AS bad_rows FROM c_p_rows
WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'stage_admissions', reason, count(*) FROM c_a_checked
WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'stage_diagnoses', reason, count(*) FROM c_d_rows
WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'stage_labs', reason, count(*) FROM c_l_rows
WHERE reason IS NOT NULL GROUP BY reason
