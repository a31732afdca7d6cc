SELECT year, avg(element_value) AS avg_value FROM temps GROUP BY year
