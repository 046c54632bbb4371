SELECT count(*) AS n_countries FROM s_country
