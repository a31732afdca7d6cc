SELECT count(*) AS n_obs FROM daily
