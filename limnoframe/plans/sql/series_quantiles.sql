WITH probs AS (SELECT [0.1, 0.2, 0.25, 0.333, 0.4, 0.5, 0.6, 0.667, 0.75, 0.8, 0.9] AS ps),
qs AS (
  SELECT station_id, variable,
         quantile_cont(value, [0.1, 0.2, 0.25, 0.333, 0.4, 0.5, 0.6, 0.667, 0.75, 0.8, 0.9]) AS qv
  FROM station_series WHERE value IS NOT NULL GROUP BY station_id, variable)
SELECT station_id, variable, CAST(ps[i] AS DOUBLE) AS p, qv[i] AS q
FROM qs, probs, (SELECT unnest(range(1, 12)) AS i) idx
