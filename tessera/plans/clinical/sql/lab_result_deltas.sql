SELECT patient_id, admission_id, lab_test_id, lab_datetime,
       lag(lab_datetime) OVER w AS prev_datetime, lag(lab_value) OVER w AS prev_value,
       CAST(lab_value AS DOUBLE) - CAST(lag(lab_value) OVER w AS DOUBLE) AS delta,
       CAST(date_diff('microsecond', lag(lab_datetime) OVER w, lab_datetime) AS DOUBLE) / 3600000000.0
         AS hours_since
FROM c_labs
WINDOW w AS (PARTITION BY patient_id, admission_id, lab_test_id ORDER BY lab_datetime)
