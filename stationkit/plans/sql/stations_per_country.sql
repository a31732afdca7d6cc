SELECT c.country_code, c.country_name, coalesce(n.num_stations, 0) AS num_stations
FROM countries c
LEFT JOIN (SELECT country_code, count(DISTINCT station_id) AS num_stations FROM enriched
           WHERE country_code IS NOT NULL GROUP BY country_code) n
  ON n.country_code = c.country_code
