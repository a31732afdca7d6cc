SELECT s.*, 'US' AS country_code, st.state_name
FROM stations s LEFT JOIN states st ON st.state_code = s.state_code
WHERE starts_with(s.station_id, 'US')
