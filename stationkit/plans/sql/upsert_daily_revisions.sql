WITH d AS (
  SELECT DISTINCT station_id, date, element, element_value, measurement_flag, quality_flag,
         source_flag, observation_time, file_name
  FROM daily
), y AS (
  SELECT *, TRY_CAST(substr(file_name, 1, 4) AS INTEGER) AS fy FROM d
), latest AS (
  SELECT *, max(fy) OVER (PARTITION BY station_id, date, element) AS max_fy FROM y
)
SELECT station_id, pd AS date, CAST(year(pd) AS INTEGER) AS year, element, element_value,
       measurement_flag, quality_flag, source_flag, observation_time, file_name
FROM (SELECT *, CASE WHEN length(date) = 8 THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS pd
      FROM latest WHERE fy = max_fy)
