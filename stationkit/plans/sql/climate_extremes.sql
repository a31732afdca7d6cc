WITH l AS (
  SELECT station_id, quantile_cont(prcp, 0.95) AS top FROM station_days
  WHERE year BETWEEN 1991 AND 2020 AND prcp >= 10 GROUP BY station_id
), f AS (
  SELECT *, sum(prcp) OVER (PARTITION BY station_id, year ORDER BY date RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND CURRENT ROW) AS five
  FROM station_days
)
SELECT f.station_id, year, CASE WHEN count(tmin) > 0 THEN count(*) FILTER (WHERE tmin < 0) END AS frost_days,
       CASE WHEN count(tmax) > 0 THEN count(*) FILTER (WHERE tmax > 250) END AS summer_days,
       CASE WHEN count(tmin) > 0 THEN count(*) FILTER (WHERE tmin > 200) END AS tropical_nights,
       CASE WHEN count(prcp) > 0 THEN count(*) FILTER (WHERE prcp >= 10) END AS wet_days,
       avg(prcp) FILTER (WHERE prcp >= 10) AS wet_day_mean, max(five) AS max_5day_prcp,
       CASE WHEN count(prcp) > 0 AND any_value(top) IS NOT NULL
            THEN coalesce(sum(prcp) FILTER (WHERE prcp >= 10 AND prcp > top + 1e-6), 0) END AS very_wet_total
FROM f LEFT JOIN l ON l.station_id = f.station_id GROUP BY f.station_id, year
