WITH y AS (
  SELECT substr(station_id, 1, 2) AS country_code, year, avg(anomaly) AS anomaly, count(DISTINCT station_id) AS n_stations
  FROM anomalies GROUP BY ALL
), t AS (
  SELECT country_code, regr_slope(anomaly, year) AS slope, avg(year) AS mid, avg(anomaly) AS height, count(*) AS n FROM y GROUP BY country_code
)
SELECT y.country_code, y.year, anomaly, n_stations, CASE WHEN n = 1 THEN anomaly ELSE height + slope * (year - mid) END AS trend
FROM y JOIN t ON t.country_code = y.country_code
