WITH counted AS (
  SELECT d.series_id, d.station_id, CAST(d.day AS DATE) AS day, d.loaded_at,
         CASE WHEN isnan(d.value) OR d.value = -9999 THEN NULL WHEN d.value < 0 THEN 0.0 ELSE d.value END AS value
  FROM daily_values d JOIN series_info s ON s.series_id = d.series_id
  WHERE lower(trim(d.variable)) = 'pptn' AND s.source = 'gauge'
    AND d.loaded_at < CAST(CAST(last_day(CAST(d.day AS DATE)) + INTERVAL 90 DAY AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY loaded_at DESC) AS rn FROM counted) t
  WHERE rn = 1)
SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(value) AS pptn_mm,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN day END) AS n_days
FROM latest GROUP BY station_id, date_trunc('month', day)
