-- Each month looks its neighbours up by date; no window runs over the months.
WITH sampled AS (
  SELECT DISTINCT station_id, last_day(day) AS month_end FROM river_tp WHERE tp IS NOT NULL),
loads AS (
  SELECT f.station_id, last_day(f.day) AS month_end,
         CASE WHEN bool_or(s.station_id IS NOT NULL) THEN sum(f.flux_kg_day) END AS load
  FROM river_flux f LEFT JOIN sampled s ON s.station_id = f.station_id AND s.month_end = last_day(f.day)
  GROUP BY 1, 2),
winters AS (
  SELECT station_id, y AS winter_year, last_day(make_date(CASE WHEN m >= 10 THEN y - 1 ELSE y END, m, 1)) AS month_end
  FROM (SELECT station_id, unnest(range(min(year(day)), max(year(day)) + 2)) AS y FROM river_flux GROUP BY 1) r,
       (SELECT unnest([10, 11, 12, 1, 2, 3]) AS m) ms),
spans AS (SELECT station_id, min(month_end) AS m0, max(month_end) AS m1 FROM loads GROUP BY 1),
filled AS (
  SELECT w.station_id, w.winter_year, o.station_id IS NOT NULL AS seen,
         coalesce(o.load, CASE WHEN month(w.month_end) <> 10 THEN p.load END, CASE WHEN month(w.month_end) <> 3 THEN n.load END) AS load
  FROM winters w
  JOIN spans s ON s.station_id = w.station_id AND w.month_end BETWEEN s.m0 AND s.m1
  LEFT JOIN loads o ON o.station_id = w.station_id AND o.month_end = w.month_end
  LEFT JOIN loads p ON p.station_id = w.station_id AND p.month_end = last_day(w.month_end - INTERVAL 1 MONTH)
  LEFT JOIN loads n ON n.station_id = w.station_id AND n.month_end = last_day(w.month_end + INTERVAL 1 DAY)),
totals AS (
  SELECT station_id, winter_year, CASE WHEN count(load) >= 4 THEN sum(load) END AS load
  FROM filled GROUP BY 1, 2 HAVING bool_or(seen)),
summers AS (
  SELECT station_id, year(sample_date) AS y, avg(tp) AS tp FROM chem_rows WHERE month(sample_date) BETWEEN 6 AND 8 GROUP BY 1, 2)
SELECT m.lake_id, CAST(t.winter_year AS INTEGER) AS winter_year, sum(t.load) AS load_kg, count(t.load) AS n_rivers,
       any_value(s.tp) AS tp_summer
FROM totals t
JOIN monitoring_stations m ON m.station_id = t.station_id
LEFT JOIN summers s ON s.station_id = m.lake_id AND s.y = t.winter_year
WHERE m.lake_id IS NOT NULL
GROUP BY 1, 2
