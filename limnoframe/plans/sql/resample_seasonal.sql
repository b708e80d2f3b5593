SELECT c.station_id, c.variable, c.season_end,
       CASE month(c.season_end) WHEN 1 THEN 'wint' WHEN 4 THEN 'spr' WHEN 7 THEN 'summ' ELSE 'aut' END AS season,
       CASE WHEN a.n_days > 0 THEN CASE WHEN c.variable IN ('pptn', 'pet') THEN a.s ELSE a.m END END AS value,
       CAST(coalesce(a.n_days, 0) AS BIGINT) AS n_days
FROM (
  SELECT station_id, variable, CAST(last_day(CAST(m AS DATE)) AS DATE) AS season_end
  FROM (SELECT station_id, variable,
               unnest(generate_series(
                 CAST(date_trunc('month', min(day) + to_months(CAST((13 - month(min(day))) % 3 AS INTEGER))) AS TIMESTAMP),
                 CAST(date_trunc('month', max(day) + to_months(CAST((13 - month(max(day))) % 3 AS INTEGER))) AS TIMESTAMP),
                 INTERVAL 3 MONTH)) AS m
        FROM station_series GROUP BY station_id, variable) g) c
LEFT JOIN (
  SELECT station_id, variable,
         CAST(last_day(day + to_months(CAST((13 - month(day)) % 3 AS INTEGER))) AS DATE) AS season_end,
         sum(CASE WHEN variable = 'pptn' AND value < 0 THEN 0.0 ELSE value END) AS s,
         avg(value) AS m, count(value) AS n_days
  FROM station_series GROUP BY 1, 2, 3) a
  ON a.station_id = c.station_id AND a.variable = c.variable AND a.season_end = c.season_end
