SELECT substr(station_id, 1, 2) AS country_code, year, element, count(*) AS n_obs,
       avg(element_value) AS avg_value
FROM readings WHERE element IN ('TMIN', 'TMAX')
GROUP BY substr(station_id, 1, 2), year, element
