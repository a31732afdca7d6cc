WITH listed AS (
  SELECT DISTINCT station_id, element FROM inventory
  WHERE station_id IS NOT NULL AND element IS NOT NULL
), seen AS (
  SELECT station_id, element, count(*) AS n_obs FROM readings GROUP BY station_id, element
)
SELECT coalesce(l.station_id, s.station_id) AS station_id, coalesce(l.element, s.element) AS element,
       CASE WHEN s.n_obs IS NULL THEN 'inventory_only' ELSE 'readings_only' END AS source,
       coalesce(s.n_obs, 0) AS n_obs
FROM listed l FULL OUTER JOIN seen s ON l.station_id = s.station_id AND l.element = s.element
WHERE l.station_id IS NULL OR s.n_obs IS NULL
