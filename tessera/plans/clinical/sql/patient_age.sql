SELECT patient_id,
       CAST(2025 - year(patient_dob)
            - CASE WHEN (1, 1, 0::BIGINT) < (month(patient_dob), day(patient_dob),
                                            epoch_us(patient_dob) - epoch_us(date_trunc('day', patient_dob)))
                   THEN 1 ELSE 0 END AS INTEGER) AS age
FROM c_patients
