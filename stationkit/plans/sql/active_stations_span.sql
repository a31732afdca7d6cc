SELECT * FROM enriched WHERE first_year <= 2017 AND last_year >= 2017
