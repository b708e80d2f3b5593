WITH RECURSIVE outlets AS (
  SELECT station_id, outlet_cell_id AS cell_id FROM monitoring_stations
  WHERE outlet_cell_id IN (SELECT cell_id FROM flow_links)),
up(station_id, cell_id) AS (
  SELECT station_id, cell_id FROM outlets
  UNION
  SELECT u.station_id, f.cell_id FROM up u JOIN flow_links f ON f.downstream_id = u.cell_id),
merged AS (
  SELECT DISTINCT coalesce(t.station_id, u.station_id) AS station_id, u.cell_id
  FROM up u JOIN monitoring_stations m ON m.station_id = u.station_id
  LEFT JOIN (SELECT DISTINCT station_id FROM outlets) t ON t.station_id = m.merge_into),
squares AS (
  SELECT m.station_id, f.x - 50 AS x0, f.x + 50 AS x1, f.y - 50 AS y0, f.y + 50 AS y1
  FROM merged m JOIN flow_links f ON f.cell_id = m.cell_id),
clean_grid AS (
  SELECT DISTINCT variable, CAST(day AS DATE) AS day, ix, iy, value FROM grid_values
  WHERE value IS NOT NULL AND NOT isnan(value)),
footprints AS (
  SELECT DISTINCT ix, iy, 250000 + 1000 * ix AS gx, 6550000 + 1000 * iy AS gy FROM clean_grid),
weights AS (
  SELECT s.station_id, g.ix, g.iy,
         sum((least(s.x1, g.gx + 1000) - greatest(s.x0, g.gx)) * (least(s.y1, g.gy + 1000) - greatest(s.y0, g.gy))) AS area
  FROM squares s JOIN footprints g ON s.x0 < g.gx + 1000 AND s.x1 > g.gx AND s.y0 < g.gy + 1000 AND s.y1 > g.gy
  GROUP BY 1, 2, 3),
whole AS (SELECT station_id, 10000.0 * count(*) AS area FROM squares GROUP BY 1)
SELECT w.station_id, g.variable, g.day,
       sum(g.value * w.area) / sum(w.area) - CASE WHEN g.variable = 'TG' THEN 273.15 ELSE 0 END AS value,
       sum(w.area) / any_value(a.area) AS coverage
FROM clean_grid g JOIN weights w ON w.ix = g.ix AND w.iy = g.iy JOIN whole a ON a.station_id = w.station_id
GROUP BY w.station_id, g.variable, g.day
