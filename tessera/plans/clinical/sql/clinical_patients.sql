SELECT * FROM c_patients
