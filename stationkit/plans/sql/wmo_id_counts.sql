SELECT wmo_id, count(*) AS n_stations FROM stations GROUP BY wmo_id
