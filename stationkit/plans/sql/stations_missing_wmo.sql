SELECT * FROM stations WHERE wmo_id IS NULL
