SELECT 'countries' AS table_name, count(*) AS n_rows, CAST(2 AS INTEGER) AS n_cols FROM country_lines
UNION ALL SELECT 'states', count(*), CAST(2 AS INTEGER) FROM state_lines
UNION ALL SELECT 'stations', count(*), CAST(9 AS INTEGER) FROM station_lines
UNION ALL SELECT 'inventory', count(*), CAST(6 AS INTEGER) FROM inventory_lines
