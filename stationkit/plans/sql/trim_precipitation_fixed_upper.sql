SELECT * FROM country_year WHERE avg_prcp > 0 AND avg_prcp < 77
