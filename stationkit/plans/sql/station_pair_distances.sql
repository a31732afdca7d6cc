SELECT * FROM nz_pairs
