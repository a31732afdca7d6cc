WITH x AS (SELECT avg_prcp AS x FROM country_year WHERE avg_prcp IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS m FROM x),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(CAST(floor((x - lo) / ((hi - lo) / 15.0)) AS INTEGER) + 1, 15) END AS bin,
         lo, hi, m
  FROM x CROSS JOIN b
)
SELECT CAST(bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 15.0) END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 15.0) END AS upper,
       count(*) AS n, m AS mean
FROM binned GROUP BY bin, lo, hi, m
