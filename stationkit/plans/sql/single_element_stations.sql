SELECT e.*, 'PRCP' AS element FROM enriched e
WHERE e.all_elem_count = 1
  AND EXISTS (SELECT 1 FROM inventory i WHERE i.station_id = e.station_id AND i.element = 'PRCP')
