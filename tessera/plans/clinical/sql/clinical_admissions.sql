SELECT * FROM c_admissions
