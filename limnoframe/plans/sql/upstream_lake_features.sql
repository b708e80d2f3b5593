-- Walks down from every lake outlet cell by cell until it meets another one.
WITH RECURSIVE outlets AS (
  SELECT DISTINCT m.station_id, f.cell_id
  FROM monitoring_stations m JOIN flow_links f ON f.cell_id = m.outlet_cell_id WHERE m.kind = 'lake'),
walk AS (
  SELECT cell_id AS start, cell_id AS at FROM outlets
  UNION
  SELECT w.start, f.downstream_id FROM walk w JOIN flow_links f ON f.cell_id = w.at
  WHERE f.downstream_id IS NOT NULL AND (w.at = w.start OR w.at NOT IN (SELECT cell_id FROM outlets))),
pairs AS (
  SELECT DISTINCT d.station_id AS lake_id, u.station_id AS upstream_id
  FROM walk w JOIN outlets u ON u.cell_id = w.start JOIN outlets d ON d.cell_id = w.at WHERE w.at <> w.start),
summers AS (
  SELECT station_id, year(sample_date) AS y, avg(tp) AS tp, avg(chla) AS chla
  FROM chem_rows WHERE month(sample_date) BETWEEN 6 AND 8 GROUP BY 1, 2)
SELECT p.lake_id, p.upstream_id, c.month_end, m.tp, m.chla, m.colour, b.tp AS tp_lag1, b.chla AS chla_lag1,
       b.colour AS colour_lag1, s.tp AS tp_summer, s.chla AS chla_summer
FROM pairs p
JOIN month_cal c ON c.lake_id = p.lake_id
LEFT JOIN sample_month m ON m.lake_id = p.upstream_id AND m.month_end = c.month_end
LEFT JOIN sample_month b ON b.lake_id = p.upstream_id AND b.month_end = date_trunc('month', c.month_end) - INTERVAL 1 DAY
LEFT JOIN summers s ON s.station_id = p.upstream_id AND s.y = year(c.month_end) - 1
