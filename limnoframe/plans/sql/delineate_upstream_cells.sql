WITH RECURSIVE outlets AS (
  SELECT m.station_id, m.outlet_cell_id AS cell_id FROM monitoring_stations m
  WHERE m.outlet_cell_id IN (SELECT cell_id FROM flow_links)),
up(station_id, cell_id) AS (
  SELECT station_id, cell_id FROM outlets
  UNION
  SELECT u.station_id, f.cell_id FROM up u JOIN flow_links f ON f.downstream_id = u.cell_id)
SELECT DISTINCT station_id, cell_id FROM up
