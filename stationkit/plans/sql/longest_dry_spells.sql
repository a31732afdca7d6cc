WITH r AS (
  SELECT station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days
  FROM (SELECT station_id, date, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run
        FROM station_days WHERE prcp < 10)
  GROUP BY station_id, run
)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n_days DESC, first_date) = 1
