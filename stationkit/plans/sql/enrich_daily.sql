SELECT r.station_id, r.date, r.year, r.element, r.element_value, r.measurement_flag,
       r.quality_flag, r.source_flag, r.observation_time, r.file_name,
       e.latitude, e.longitude, e.elevation, e.state_code, e.name, e.gsn_flag, e.hcn_crn_flag,
       e.wmo_id, e.country_code, e.country_name, e.state_name, e.core_elem_count,
       e.other_elem_count, e.all_elem_count, e.first_year, e.last_year
FROM readings r LEFT JOIN enriched e ON e.station_id = r.station_id
