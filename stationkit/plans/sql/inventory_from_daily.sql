SELECT station_id, element, min(year) AS first_year, max(year) AS last_year, count(*) AS n_obs
FROM readings GROUP BY station_id, element
