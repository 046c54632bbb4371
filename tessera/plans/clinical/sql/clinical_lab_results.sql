SELECT * FROM c_labs
