WITH c AS (
  SELECT DISTINCT station_id, least(floor((latitude + 90) / 5), 35) * 5 - 87.5 AS centre,
         floor((CASE WHEN longitude = 180 THEN -180 ELSE longitude END + 180) / 5) AS col
  FROM places WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), g AS (
  SELECT year, month, centre, col, avg(anomaly) AS anomaly, cos(radians(centre)) AS w
  FROM anomalies JOIN c USING (station_id) GROUP BY year, month, centre, col
)
SELECT year, month, count(*) AS n_cells, sum(anomaly * w) / sum(w) AS anomaly_global,
       sum(anomaly * w) FILTER (WHERE centre > 0) / sum(w) FILTER (WHERE centre > 0) AS anomaly_north,
       sum(anomaly * w) FILTER (WHERE centre < 0) / sum(w) FILTER (WHERE centre < 0) AS anomaly_south
FROM g GROUP BY year, month
