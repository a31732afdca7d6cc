SELECT station_id, count(DISTINCT element) AS core_elem_count
FROM inventory WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY station_id HAVING count(DISTINCT element) = 5
