WITH RECURSIVE outlets AS (
  SELECT m.station_id, m.outlet_cell_id AS cell_id FROM monitoring_stations m
  WHERE m.outlet_cell_id IN (SELECT cell_id FROM flow_links)),
up(station_id, cell_id) AS (
  SELECT station_id, cell_id FROM outlets
  UNION
  SELECT u.station_id, f.cell_id FROM up u JOIN flow_links f ON f.downstream_id = u.cell_id),
merges AS (
  SELECT m.station_id, m.merge_into AS target FROM monitoring_stations m
  WHERE m.merge_into IS NOT NULL AND m.merge_into <> m.station_id
    AND m.station_id IN (SELECT station_id FROM outlets) AND m.merge_into IN (SELECT station_id FROM outlets))
SELECT DISTINCT coalesce(g.target, u.station_id) AS station_id, u.cell_id
FROM up u LEFT JOIN merges g ON g.station_id = u.station_id
