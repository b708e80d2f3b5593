WITH wind AS (
  SELECT s.* FROM station_series s JOIN monitoring_stations m ON m.station_id = s.station_id
  WHERE m.kind = 'met' AND s.variable = 'wind'),
q AS (
  SELECT station_id, quantile_cont(value, 0.2) AS q20, quantile_cont(value, 0.4) AS q40,
         quantile_cont(value, 0.6) AS q60, quantile_cont(value, 0.8) AS q80
  FROM wind WHERE value IS NOT NULL GROUP BY station_id),
cal AS (
  SELECT station_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS season_end
  FROM (SELECT station_id, unnest(generate_series(
          CAST(date_trunc('month', min(day) + to_months(CAST((13 - month(min(day))) % 3 AS INTEGER))) AS TIMESTAMP),
          CAST(date_trunc('month', max(day) + to_months(CAST((13 - month(max(day))) % 3 AS INTEGER))) AS TIMESTAMP),
          INTERVAL 3 MONTH)) AS m FROM wind GROUP BY station_id) g),
agg AS (
  SELECT w.station_id, CAST(last_day(w.day + to_months(CAST((13 - month(w.day)) % 3 AS INTEGER))) AS DATE) AS season_end,
         count(CASE WHEN w.value < q.q20 THEN 1 END) AS under_q20, count(CASE WHEN w.value < q.q40 THEN 1 END) AS under_q40,
         count(CASE WHEN w.value > q.q60 THEN 1 END) AS over_q60, count(CASE WHEN w.value > q.q80 THEN 1 END) AS over_q80
  FROM wind w LEFT JOIN q ON q.station_id = w.station_id GROUP BY 1, 2)
SELECT c.station_id, c.season_end, CAST(coalesce(under_q20, 0) AS BIGINT) AS under_q20,
       CAST(coalesce(under_q40, 0) AS BIGINT) AS under_q40, CAST(coalesce(over_q60, 0) AS BIGINT) AS over_q60,
       CAST(coalesce(over_q80, 0) AS BIGINT) AS over_q80
FROM cal c LEFT JOIN agg a ON a.station_id = c.station_id AND a.season_end = c.season_end
