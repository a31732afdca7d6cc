SELECT * FROM trimmed_country
