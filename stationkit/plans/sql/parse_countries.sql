SELECT * FROM countries
