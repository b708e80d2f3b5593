WITH met AS (
  SELECT s.station_id, s.day, CASE WHEN s.value < 0 THEN 0.0 ELSE s.value END AS value
  FROM station_series s JOIN monitoring_stations m ON m.station_id = s.station_id
  WHERE m.kind = 'met' AND s.variable = 'pptn'),
b AS (SELECT station_id, min(day) AS d0, max(day) AS d1 FROM met GROUP BY station_id),
yrs AS (SELECT station_id, d0, unnest(generate_series(year(d0) + 1, year(d1))) AS winter_year FROM b)
SELECT y.station_id, CAST(y.winter_year AS INTEGER) AS winter_year,
       CASE WHEN y.d0 <= make_date(y.winter_year - 1, 11, 1) AND count(m.value) > 0 THEN sum(m.value) END AS pptn_winter,
       CAST(count(m.value) AS BIGINT) AS n_days
FROM yrs y LEFT JOIN met m ON m.station_id = y.station_id
  AND m.day BETWEEN make_date(y.winter_year - 1, 11, 1) AND make_date(y.winter_year, 4, 30)
GROUP BY y.station_id, y.winter_year, y.d0
