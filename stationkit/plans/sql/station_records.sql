WITH v AS (
  SELECT station_id, 'hottest_day' AS record, tmax AS value, -tmax AS rank, date FROM station_days
  UNION ALL SELECT station_id, 'coldest_night', tmin, tmin, date FROM station_days
  UNION ALL SELECT station_id, 'wettest_day', prcp, -prcp, date FROM station_days
  UNION ALL SELECT station_id, 'snowiest_day', snow, -snow, date FROM station_days
  UNION ALL SELECT station_id, 'deepest_snow', snwd, -snwd, date FROM station_days
)
SELECT station_id, record, value, date FROM v WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, record ORDER BY rank, date) = 1
