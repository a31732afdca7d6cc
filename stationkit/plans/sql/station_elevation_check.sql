SELECT country_code, country_name, count(DISTINCT station_id) AS n_stations,
  count(DISTINCT station_id) FILTER (WHERE elevation = -999.9) AS n_unknown,
  count(DISTINCT station_id) FILTER (WHERE elevation IS NULL) AS n_blank
FROM geography WHERE station_id IS NOT NULL
GROUP BY country_code, country_name HAVING n_unknown + n_blank > 0
