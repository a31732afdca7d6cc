SELECT station_id, min(first_year) AS first_year, max(last_year) AS last_year
FROM inventory WHERE element IS NOT NULL GROUP BY station_id
