WITH d AS (
  SELECT station_id, date, year, tmax,
         CAST(strftime(CASE WHEN strftime(date, '%m%d') = '0229' THEN date - 1 ELSE date END, '%j') AS INTEGER)
           - CASE WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) AND month(date) > 2 THEN 1 ELSE 0 END AS num
  FROM station_days WHERE tmax IS NOT NULL
), t AS (
  SELECT n.station_id, n.num, quantile_cont(b.tmax, 0.9) AS top
  FROM (SELECT DISTINCT station_id, num FROM d) n
  JOIN d b ON b.station_id = n.station_id AND b.year BETWEEN 1991 AND 2020
    AND least(abs(b.num - n.num), 365 - abs(b.num - n.num)) <= 7
  GROUP BY n.station_id, n.num
), hot AS (
  SELECT d.station_id, date, tmax, date - CAST(row_number() OVER (PARTITION BY d.station_id ORDER BY date) AS INTEGER) AS run
  FROM d JOIN t ON t.station_id = d.station_id AND t.num = d.num WHERE tmax > top + 1e-6
)
SELECT station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, max(tmax) AS peak_tmax
FROM hot GROUP BY station_id, run HAVING count(*) >= 3
