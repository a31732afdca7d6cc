SELECT count(*) AS n_unknown, count(*) = 0 AS is_subset
FROM (SELECT DISTINCT station_id FROM daily d
      WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = d.station_id))
