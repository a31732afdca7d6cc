SELECT t.country_code, r.name AS country_name, r.num, t.avg_prcp AS value
FROM trimmed_country t JOIN region_nums r ON r.fips = t.country_code
