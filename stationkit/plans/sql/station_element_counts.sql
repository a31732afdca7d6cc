SELECT station_id,
       count(DISTINCT element) FILTER (WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS core_elem_count,
       count(DISTINCT element) FILTER (WHERE element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS other_elem_count,
       count(DISTINCT element) AS all_elem_count
FROM inventory GROUP BY station_id
