WITH m AS (
  SELECT station_id, year, max(prcp) AS top FROM station_days WHERE prcp IS NOT NULL GROUP BY station_id, year
), s AS (
  SELECT station_id, count(*) AS n_years, avg(top) AS mean, stddev_samp(top) AS dev FROM m GROUP BY station_id HAVING count(*) > 1
)
SELECT station_id, CAST(t AS INTEGER) AS return_years, n_years,
       mean - dev * sqrt(6) / pi() * (0.5772157 + ln(-ln(1 - 1.0 / CAST(t AS DOUBLE)))) AS prcp_level
FROM s, (VALUES (2), (10), (50), (100)) AS periods(t)
