SELECT * FROM country_year WHERE avg_prcp = (SELECT max(avg_prcp) FROM country_year)
