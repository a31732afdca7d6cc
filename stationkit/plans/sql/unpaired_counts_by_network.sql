SELECT 'gsn_flag' AS flag_column, gsn_flag AS flag, count(*) AS n_stations,
       CAST(sum(n_days) AS BIGINT) AS n_days
FROM network_unpaired GROUP BY gsn_flag
UNION ALL
SELECT 'hcn_crn_flag', hcn_crn_flag, count(*), CAST(sum(n_days) AS BIGINT)
FROM network_unpaired GROUP BY hcn_crn_flag
