SELECT unit_id, unit_string FROM c_lab_units
