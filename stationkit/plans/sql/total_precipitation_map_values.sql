SELECT t.country_code, r.name AS country_name, r.num, t.cumu_rain AS value
FROM country_totals t JOIN region_nums r ON r.fips = t.country_code
