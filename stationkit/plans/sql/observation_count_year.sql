SELECT y.year, count(d.file_name) AS n_obs
FROM (SELECT CAST(v AS INTEGER) AS year FROM (VALUES (2010), (2017)) AS t(v)) y
LEFT JOIN daily d ON d.file_name = CAST(y.year AS VARCHAR) || '.csv.gz'
GROUP BY y.year
