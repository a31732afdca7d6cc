SELECT d.* FROM daily d WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = d.station_id)
