WITH m AS (
  SELECT station_id, month BETWEEN 4 AND 9 AS mid, (tmax_normal + tmin_normal) / 20 AS t,
         prcp_normal / 10 * [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month] AS p
  FROM normals WHERE tmax_normal + tmin_normal + prcp_normal IS NOT NULL
), s AS (
  SELECT station_id, avg(t) AS mean_temperature, sum(p) AS yearly_prcp, min(t) AS coldest, max(t) AS warmest,
         avg(t) FILTER (WHERE mid) >= avg(t) FILTER (WHERE NOT mid) AS north,
         sum(p) FILTER (WHERE mid) AS mid_p, sum(p) FILTER (WHERE NOT mid) AS ends_p
  FROM m GROUP BY station_id HAVING count(*) = 12
), r AS (
  SELECT *, 20 * mean_temperature + CASE WHEN CASE WHEN north THEN mid_p ELSE ends_p END > 0.7 * yearly_prcp THEN 280
    WHEN CASE WHEN north THEN ends_p ELSE mid_p END > 0.7 * yearly_prcp THEN 0 ELSE 140 END AS dry
  FROM s
)
SELECT station_id, CASE WHEN yearly_prcp < dry THEN 'B' WHEN coldest >= 18 THEN 'A' WHEN warmest <= 10 THEN 'E'
       WHEN coldest > 0 THEN 'C' ELSE 'D' END AS climate_group, mean_temperature, yearly_prcp
FROM r
