SELECT station_id, year, count(DISTINCT date) AS n_days,
       count(DISTINCT element) AS n_elements, count(*) AS n_obs
FROM readings WHERE year IS NOT NULL GROUP BY station_id, year
