SELECT count(*) AS n_obs FROM daily
WHERE file_name IN ('2010.csv.gz', '2011.csv.gz', '2012.csv.gz', '2013.csv.gz', '2014.csv.gz', '2015.csv.gz')
