SELECT st.state_code, st.state_name, coalesce(n.num_stations, 0) AS num_stations
FROM states st
LEFT JOIN (SELECT state_code, count(DISTINCT station_id) AS num_stations FROM stations
           WHERE state_code IS NOT NULL GROUP BY state_code) n
  ON n.state_code = st.state_code
