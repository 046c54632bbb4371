SELECT * FROM c_diagnoses
