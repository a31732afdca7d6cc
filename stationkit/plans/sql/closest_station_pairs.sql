SELECT *, row_number() OVER (ORDER BY distance, station_id1, station_id2) AS rank
FROM nz_pairs
