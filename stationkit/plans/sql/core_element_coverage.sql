SELECT element, count(*) AS n_stations FROM inventory WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY element
