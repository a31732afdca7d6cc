SELECT file_name, element, count(*) AS n_obs,
       count(*) FILTER (WHERE quality_flag IS NOT NULL) AS n_flagged,
       count(*) FILTER (WHERE quality_flag IS NOT NULL) / count(*) AS flagged_share
FROM daily GROUP BY file_name, element
