SELECT gender_id, gender_desc FROM c_genders
