SELECT 'gsn_flag' AS flag_column, gsn_flag AS flag, count(DISTINCT station_id) AS n_stations
FROM stations GROUP BY gsn_flag
UNION ALL
SELECT 'hcn_crn_flag', hcn_crn_flag, count(DISTINCT station_id) FROM stations GROUP BY hcn_crn_flag
