SELECT series_id, any_value(station_id) AS station_id, any_value(variable) AS variable,
       min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
FROM clean_daily WHERE value IS NOT NULL GROUP BY series_id
