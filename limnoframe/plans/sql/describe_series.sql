SELECT station_id, variable, count(value) AS n, count(*) - count(value) AS n_null, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM station_series GROUP BY station_id, variable
