WITH met AS (
  SELECT s.* FROM station_series s JOIN monitoring_stations m ON m.station_id = s.station_id
  WHERE m.kind = 'met' AND s.variable IN ('pptn', 'temp')),
cal AS (
  SELECT station_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM (SELECT station_id, unnest(generate_series(CAST(date_trunc('month', min(day)) AS TIMESTAMP),
                                                  CAST(date_trunc('month', max(day)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
        FROM met GROUP BY station_id) g),
agg AS (
  SELECT station_id, CAST(last_day(day) AS DATE) AS month_end,
         count(CASE WHEN variable = 'pptn' AND value > 0 THEN 1 END) AS rain_days,
         count(CASE WHEN variable = 'pptn' AND value > 8.2 THEN 1 END) AS intense_days,
         count(CASE WHEN variable = 'temp' AND value < 0 THEN 1 END) AS subzero_days
  FROM met GROUP BY 1, 2)
SELECT c.station_id, c.month_end, CAST(coalesce(a.rain_days, 0) AS BIGINT) AS rain_days,
       CAST(coalesce(a.intense_days, 0) AS BIGINT) AS intense_days,
       CAST(coalesce(a.subzero_days, 0) AS BIGINT) AS subzero_days
FROM cal c LEFT JOIN agg a ON a.station_id = c.station_id AND a.month_end = c.month_end
