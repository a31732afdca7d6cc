SELECT count(*) FILTER (WHERE latitude < 0) AS n_stations FROM stations
