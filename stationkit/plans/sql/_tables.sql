-- Parsed archive tables shared by every check query: the same slicing,
-- trimming, blank-to-NULL and lenient casts the readers apply.
countries AS (
  SELECT nullif(trim(substr(line, 1, 2)), '') AS country_code,
         nullif(trim(substr(line, 4, 50)), '') AS country_name
  FROM country_lines
), states AS (
  SELECT nullif(trim(substr(line, 1, 2)), '') AS state_code,
         nullif(trim(substr(line, 4, 47)), '') AS state_name
  FROM state_lines
), stations AS (
  SELECT nullif(trim(substr(line, 1, 11)), '') AS station_id,
         TRY_CAST(nullif(trim(substr(line, 13, 8)), '') AS DOUBLE) AS latitude,
         TRY_CAST(nullif(trim(substr(line, 22, 9)), '') AS DOUBLE) AS longitude,
         TRY_CAST(nullif(trim(substr(line, 32, 6)), '') AS DOUBLE) AS elevation,
         nullif(trim(substr(line, 39, 2)), '') AS state_code,
         nullif(trim(substr(line, 42, 30)), '') AS name,
         nullif(trim(substr(line, 73, 3)), '') AS gsn_flag,
         nullif(trim(substr(line, 77, 3)), '') AS hcn_crn_flag,
         nullif(trim(substr(line, 81, 5)), '') AS wmo_id
  FROM station_lines
), inventory AS (
  SELECT nullif(trim(substr(line, 1, 11)), '') AS station_id,
         TRY_CAST(nullif(trim(substr(line, 13, 8)), '') AS DOUBLE) AS latitude,
         TRY_CAST(nullif(trim(substr(line, 22, 9)), '') AS DOUBLE) AS longitude,
         nullif(trim(substr(line, 32, 4)), '') AS element,
         TRY_CAST(nullif(trim(substr(line, 37, 4)), '') AS INTEGER) AS first_year,
         TRY_CAST(nullif(trim(substr(line, 42, 4)), '') AS INTEGER) AS last_year
  FROM inventory_lines
), readings AS (
  SELECT station_id, pd AS date, CAST(year(pd) AS INTEGER) AS year, element, element_value,
         measurement_flag, quality_flag, source_flag, observation_time, file_name
  FROM (SELECT *, CASE WHEN length(date) = 8 THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS pd
        FROM daily)
), geography AS (
  SELECT s.station_id, s.latitude, s.longitude, s.elevation, s.state_code, s.name, s.gsn_flag,
         s.hcn_crn_flag, s.wmo_id, substr(s.station_id, 1, 2) AS country_code, c.country_name,
         st.state_name
  FROM stations s
  LEFT JOIN countries c ON c.country_code = substr(s.station_id, 1, 2)
  LEFT JOIN states st ON st.state_code = s.state_code
), element_pairs AS (
  SELECT station_id, element, min(first_year) AS fy, max(last_year) AS ly
  FROM inventory GROUP BY station_id, element
), station_summary AS (
  SELECT station_id,
         count(*) FILTER (WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS core_elem_count,
         count(*) FILTER (WHERE element IS NOT NULL
                          AND element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS other_elem_count,
         count(element) AS all_elem_count,
         min(fy) FILTER (WHERE element IS NOT NULL) AS first_year,
         max(ly) FILTER (WHERE element IS NOT NULL) AS last_year
  FROM element_pairs WHERE station_id IS NOT NULL GROUP BY station_id
), enriched AS (
  SELECT g.*, coalesce(m.core_elem_count, 0) AS core_elem_count,
         coalesce(m.other_elem_count, 0) AS other_elem_count,
         coalesce(m.all_elem_count, 0) AS all_elem_count, m.first_year, m.last_year
  FROM geography g LEFT JOIN station_summary m ON m.station_id = g.station_id
), temps AS (
  SELECT r.*, e.country_code, e.name
  FROM readings r JOIN enriched e ON e.station_id = r.station_id
  WHERE r.element IN ('TMIN', 'TMAX') AND e.country_code = 'NZ'
), country_year AS (
  SELECT r.year, e.country_name, e.country_code, avg(r.element_value) AS avg_prcp
  FROM readings r LEFT JOIN enriched e ON e.station_id = r.station_id
  WHERE r.element = 'PRCP'
  GROUP BY r.year, e.country_name, e.country_code
), country_totals AS (
  SELECT e.country_name, e.country_code, sum(r.element_value) AS cumu_rain
  FROM readings r LEFT JOIN enriched e ON e.station_id = r.station_id
  WHERE r.element = 'PRCP'
  GROUP BY e.country_name, e.country_code
), fence AS (
  SELECT quantile_cont(avg_prcp, 0.25) AS q1, quantile_cont(avg_prcp, 0.75) AS q3,
         avg(avg_prcp) AS mean
  FROM country_year WHERE avg_prcp IS NOT NULL
), trimmed AS (
  SELECT * FROM country_year
  WHERE avg_prcp > 0 AND avg_prcp < (SELECT q3 + 1.0 * (q3 - q1) FROM fence)
), trimmed_country AS (
  SELECT country_code, country_name, avg(avg_prcp) AS avg_prcp
  FROM trimmed GROUP BY country_code, country_name
), region_nums AS (
  SELECT fips, name, row_number() OVER (ORDER BY name, fips) - 1 AS num FROM map_regions
), nz_points AS (
  SELECT station_id, latitude, longitude, name FROM stations WHERE starts_with(station_id, 'NZ')
), nz_pairs AS (
  SELECT station_id1, lat1, lon1, name1, station_id2, lat2, lon2, name2,
         2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance
  FROM (
    SELECT a.station_id AS station_id1, a.latitude AS lat1, a.longitude AS lon1, a.name AS name1,
           b.station_id AS station_id2, b.latitude AS lat2, b.longitude AS lon2, b.name AS name2,
           sin((radians(b.latitude) - radians(a.latitude)) / 2) * sin((radians(b.latitude) - radians(a.latitude)) / 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin((radians(b.longitude) - radians(a.longitude)) / 2)
               * sin((radians(b.longitude) - radians(a.longitude)) / 2) AS h
    FROM nz_points a JOIN nz_points b ON a.station_id < b.station_id
  )
  WHERE 2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) > 1.0
), unpaired AS (
  SELECT station_id, date FROM daily WHERE element IN ('TMIN', 'TMAX')
  GROUP BY station_id, date
  HAVING bool_or(element = 'TMIN') AND NOT bool_or(element = 'TMAX')
), network_unpaired AS (
  SELECT s.station_id, s.gsn_flag, s.hcn_crn_flag, u.first_date, u.n_days
  FROM stations s
  JOIN (SELECT station_id, min(date) AS first_date, count(*) AS n_days FROM unpaired GROUP BY station_id) u
    ON u.station_id = s.station_id
  WHERE s.gsn_flag = 'GSN' OR s.hcn_crn_flag IN ('HCN', 'CRN')
), current_readings AS (
  SELECT station_id, pd AS date, element, element_value, quality_flag
  FROM (
    SELECT *, max(file_name) OVER (PARTITION BY station_id, date, element) AS last_file,
           CASE WHEN length(date) = 8 THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS pd
    FROM (SELECT DISTINCT * FROM daily)
  )
  WHERE file_name = last_file
), station_days AS (
  SELECT station_id, date, CAST(year(date) AS INTEGER) AS year,
         avg(element_value) FILTER (WHERE element = 'PRCP') AS prcp, avg(element_value) FILTER (WHERE element = 'SNOW') AS snow,
         avg(element_value) FILTER (WHERE element = 'SNWD') AS snwd, avg(element_value) FILTER (WHERE element = 'TMAX') AS tmax,
         avg(element_value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM current_readings
  WHERE date IS NOT NULL AND coalesce(trim(quality_flag), '') = ''
    AND ((element = 'PRCP' AND element_value BETWEEN 0 AND 20000) OR (element = 'SNOW' AND element_value BETWEEN 0 AND 3000)
         OR (element = 'SNWD' AND element_value BETWEEN 0 AND 12000) OR (element IN ('TMAX', 'TMIN') AND element_value BETWEEN -900 AND 600))
  GROUP BY station_id, date
), monthly_climate AS (
  SELECT station_id, year, CAST(month(date) AS INTEGER) AS month, sum(prcp) AS prcp_total, count(prcp) AS n_prcp_days,
         sum(snow) AS snow_total, max(snwd) AS snwd_max, avg(tmax) AS tmax_mean, count(tmax) AS n_tmax_days,
         avg(tmin) AS tmin_mean, count(tmin) AS n_tmin_days
  FROM station_days GROUP BY ALL
), normals AS (
  SELECT station_id, month, avg(tmax_mean) AS tmax_normal, count(tmax_mean) AS n_tmax_years, avg(tmin_mean) AS tmin_normal,
         count(tmin_mean) AS n_tmin_years, avg(prcp_total / nullif(n_prcp_days, 0)) AS prcp_normal, count(prcp_total) AS n_prcp_years
  FROM monthly_climate WHERE year BETWEEN 1991 AND 2020 GROUP BY station_id, month
), anomalies AS (
  SELECT m.station_id, m.year, m.month, (tmax_mean + tmin_mean) / 2 - (tmax_normal + tmin_normal) / 2 AS anomaly
  FROM monthly_climate m JOIN normals n ON n.station_id = m.station_id AND n.month = m.month
  WHERE (tmax_mean + tmin_mean) + (tmax_normal + tmin_normal) IS NOT NULL
), places AS (
  SELECT DISTINCT station_id, latitude, longitude FROM stations
  WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), neighbour_bias AS (
  SELECT station_id, year, count(*) AS n_days, avg(own - others) AS mean_difference
  FROM (
    SELECT d.station_id, d.date, d.year, any_value(d.tmax) AS own, avg(o.tmax) AS others
    FROM station_days d
    JOIN (
      SELECT DISTINCT a.station_id, b.station_id AS neighbour_id
      FROM places a JOIN places b ON a.station_id <> b.station_id
      WHERE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) <= 100
    ) near ON near.station_id = d.station_id
    JOIN station_days o ON o.station_id = near.neighbour_id AND o.date = d.date
    WHERE d.tmax IS NOT NULL AND o.tmax IS NOT NULL
    GROUP BY d.station_id, d.date, d.year
  )
  GROUP BY station_id, year
)
