SELECT min(avg_prcp) AS min, quantile_cont(avg_prcp, 0.25) AS q1,
       quantile_cont(avg_prcp, 0.5) AS median, avg(avg_prcp) AS mean,
       quantile_cont(avg_prcp, 0.75) AS q3, max(avg_prcp) AS max
FROM country_year WHERE avg_prcp IS NOT NULL
