SELECT station_id, variable, day, value, n_series FROM station_series
