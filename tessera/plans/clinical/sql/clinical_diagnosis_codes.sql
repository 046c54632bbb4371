SELECT diagnosis_code, diagnosis_description FROM c_diagnosis_codes
