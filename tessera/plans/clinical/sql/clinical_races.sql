SELECT race_id, race_desc FROM c_races
