SELECT station_id, file_name, element, count(*) FILTER (WHERE element_value < low) AS n_below,
  count(*) FILTER (WHERE element_value > high AND NOT isnan(element_value)) AS n_above
FROM daily JOIN (VALUES ('PRCP', 0, 20000), ('SNOW', 0, 3000), ('SNWD', 0, 12000), ('TMAX', -900, 600), ('TMIN', -900, 600))
  AS ranges(element, low, high) USING (element)
GROUP BY ALL HAVING n_below + n_above > 0
