, c_next AS (
  SELECT patient_id, admission_id, admission_end,
         lead(admission_id) OVER w AS next_admission_id,
         lead(admission_start) OVER w AS next_start
  FROM c_admissions
  WINDOW w AS (PARTITION BY patient_id ORDER BY admission_start, admission_id)
)
SELECT patient_id, admission_id, next_admission_id,
       CAST(date_diff('microsecond', admission_end, next_start) AS DOUBLE) / 86400000000.0
         AS days_between
FROM c_next
WHERE admission_end IS NOT NULL AND next_admission_id IS NOT NULL
  AND next_start >= admission_end
  AND date_diff('microsecond', admission_end, next_start) <= 30 * 86400000000
