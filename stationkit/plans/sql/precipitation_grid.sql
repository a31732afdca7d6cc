WITH lats AS (SELECT range - 89.5 AS clat FROM range(180)), lons AS (SELECT range - 179.5 AS clon FROM range(360)
), near AS (
  SELECT station_id, clat, clon, min(km) AS km FROM (
    SELECT station_id, clat, clon, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(clat) - radians(latitude)) / 2), 2)
             + cos(radians(latitude)) * cos(radians(clat)) * pow(sin((radians(clon) - radians(longitude)) / 2), 2)))) AS km
    FROM places, lats, lons)
  WHERE km <= 300 GROUP BY station_id, clat, clon
)
SELECT CAST(clat AS DOUBLE) AS latitude, CAST(clon AS DOUBLE) AS longitude, month, count(*) AS n_stations,
       sum(prcp_normal / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS prcp_estimate
FROM near JOIN normals USING (station_id) WHERE prcp_normal IS NOT NULL GROUP BY clat, clon, month
