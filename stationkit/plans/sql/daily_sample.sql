SELECT * FROM daily
ORDER BY station_id NULLS FIRST, date NULLS FIRST, element NULLS FIRST, file_name NULLS FIRST,
         element_value NULLS FIRST, measurement_flag NULLS FIRST, quality_flag NULLS FIRST,
         source_flag NULLS FIRST, observation_time NULLS FIRST
LIMIT 500
