SELECT file_name, count(*) AS n_obs,
       count(*) FILTER (WHERE year < TRY_CAST(substr(file_name, 1, 4) AS INTEGER)) AS n_late,
       count(*) FILTER (WHERE year < TRY_CAST(substr(file_name, 1, 4) AS INTEGER)) / count(*) AS late_share
FROM readings GROUP BY file_name
