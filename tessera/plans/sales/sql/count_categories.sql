SELECT count(*) AS n_categories FROM s_category
