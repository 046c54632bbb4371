, c_ok AS (
  SELECT CAST(admission_start AS DATE) AS s, CAST(admission_end AS DATE) AS e,
         admission_start, admission_end
  FROM c_admissions WHERE admission_end IS NULL OR admission_end >= admission_start
), c_days AS (
  SELECT CAST(unnest(generate_series(min(s), greatest(max(s), max(e)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c_ok
)
SELECT d.day,
       (SELECT count(*) FROM c_ok WHERE admission_start < d.day + INTERVAL 1 DAY
          AND (admission_end IS NULL OR admission_end >= d.day)) AS in_house,
       (SELECT count(*) FROM c_ok WHERE s = d.day) AS admitted,
       (SELECT count(*) FROM c_ok WHERE e = d.day) AS discharged
FROM c_days d
