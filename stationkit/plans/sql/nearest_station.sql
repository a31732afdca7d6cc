WITH p AS (
  SELECT DISTINCT station_id, substr(station_id, 1, 2) AS country, latitude, longitude
  FROM stations WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), d AS (
  SELECT station_id, nearest_id, 2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance
  FROM (
    SELECT a.station_id, b.station_id AS nearest_id,
           sin((radians(b.latitude) - radians(a.latitude)) / 2) * sin((radians(b.latitude) - radians(a.latitude)) / 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin((radians(b.longitude) - radians(a.longitude)) / 2)
               * sin((radians(b.longitude) - radians(a.longitude)) / 2) AS h
    FROM p a JOIN p b ON a.country = b.country AND a.station_id <> b.station_id
  )
)
SELECT station_id, nearest_id, distance FROM d
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance, nearest_id) = 1
