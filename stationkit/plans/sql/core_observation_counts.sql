SELECT element, count(*) AS n_obs FROM daily WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY element
