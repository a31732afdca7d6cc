SELECT count(avg_prcp) AS n, avg(avg_prcp) AS mean, stddev_samp(avg_prcp) AS stddev,
       min(avg_prcp) AS min, max(avg_prcp) AS max
FROM country_year
