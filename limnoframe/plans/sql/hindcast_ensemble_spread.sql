SELECT c.station_id, c.variable, c.day, count(c.value) AS n_members, avg(c.value) AS mean,
       CASE WHEN count(c.value) >= 2 THEN stddev_samp(c.value) END AS sd, min(c.value) AS min, max(c.value) AS max
FROM clean_daily c JOIN series_info s ON s.series_id = c.series_id
WHERE s.source = 'hindcast' GROUP BY c.station_id, c.variable, c.day
