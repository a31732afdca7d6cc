SELECT * FROM enriched WHERE first_year = 2017 OR last_year = 2017
