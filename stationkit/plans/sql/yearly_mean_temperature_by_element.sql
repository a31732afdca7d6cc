SELECT year, element, avg(element_value) AS avg_value FROM temps GROUP BY year, element
