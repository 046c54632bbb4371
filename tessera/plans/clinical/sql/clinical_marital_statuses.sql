SELECT marital_status_id, marital_status_desc FROM c_marital_statuses
