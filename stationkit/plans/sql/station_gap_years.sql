WITH years AS (
  SELECT DISTINCT station_id, year FROM readings WHERE year IS NOT NULL
), spans AS (
  SELECT station_id, min(year) AS first_year, max(year) AS last_year FROM years GROUP BY station_id
)
SELECT s.station_id, CAST(g.y AS INTEGER) AS gap_year
FROM spans s, LATERAL (SELECT unnest(range(s.first_year, s.last_year + 1)) AS y) g
WHERE NOT EXISTS (SELECT 1 FROM years r WHERE r.station_id = s.station_id AND r.year = g.y)
