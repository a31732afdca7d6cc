SELECT station_id, date, year, prcp, snow, snwd, tmax, tmin FROM station_days
