WITH f AS (
  SELECT d.file_name,
         NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = d.station_id) AS unknown_station,
         (CASE WHEN length(d.date) = 8 THEN try_strptime(d.date, '%Y%m%d') END) IS NULL AS bad_date,
         d.element_value IS NULL AS null_value
  FROM daily d
)
SELECT file_name, count(*) AS n_rows,
       count(*) FILTER (WHERE unknown_station) AS n_unknown_station,
       count(*) FILTER (WHERE bad_date) AS n_bad_date,
       count(*) FILTER (WHERE null_value) AS n_null_value,
       count(*) FILTER (WHERE NOT unknown_station AND NOT bad_date AND NOT null_value) AS n_valid
FROM f GROUP BY file_name
