SELECT series_id, station_id, variable, day, value, flag, loaded_at FROM clean_daily
