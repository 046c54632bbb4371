SELECT patient_id, admission_id, stay_days AS length_of_stay_days FROM c_stays
