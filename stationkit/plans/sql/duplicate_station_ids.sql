SELECT station_id, count(*) AS n_lines, count(DISTINCT (latitude, longitude)) AS n_locations
FROM stations WHERE station_id IS NOT NULL
GROUP BY station_id HAVING count(*) > 1
