WITH parts AS (
  SELECT c.catchment_id, c.station_id, unnest(c.polygons) AS part FROM catchment_shapes c WHERE c.polygons IS NOT NULL),
rings AS (
  SELECT catchment_id, generate_subscripts(part, 1) AS ri, unnest(part) AS ring, row_number() OVER () AS pid FROM parts),
closed AS (
  SELECT catchment_id, ri, pid,
         CASE WHEN len(ring) > 0 AND (ring[1].x <> ring[len(ring)].x OR ring[1].y <> ring[len(ring)].y)
              THEN list_append(ring, ring[1]) ELSE ring END AS r FROM rings),
areas AS (
  SELECT catchment_id, ri,
         abs(coalesce(list_sum(list_transform(range(1, len(r)), lambda i: r[i].x * r[i + 1].y - r[i + 1].x * r[i].y)), 0) / 2.0) AS a
  FROM closed),
tot AS (SELECT catchment_id, sum(CASE WHEN ri = 1 THEN a ELSE -a END) AS area FROM areas GROUP BY catchment_id)
SELECT c.catchment_id, c.station_id, m.station_name, m.longitude, m.latitude, t.area / 1e6 AS area_km2
FROM catchment_shapes c JOIN monitoring_stations m ON m.station_id = c.station_id
LEFT JOIN tot t ON t.catchment_id = c.catchment_id
