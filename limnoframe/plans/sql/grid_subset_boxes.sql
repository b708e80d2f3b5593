-- Transverse Mercator (Krueger series) on WGS84, UTM zone 33N; constants derived from a = 6378137, 1/f = 298.257223563, k0 = 0.9996.
WITH s AS (
  SELECT *, trim(buffer) AS b,
         regexp_extract(limits, '^\s*BOX\(\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*\s\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*\s\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*\)\s*$',
                        ['w', 's', 'e', 'n']) AS box
  FROM monitoring_stations WHERE epsg = 4326),
p AS (
  SELECT *, CASE WHEN regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS buffer_m,
         TRY_CAST(box.w AS DOUBLE) AS w, TRY_CAST(box.s AS DOUBLE) AS so, TRY_CAST(box.e AS DOUBLE) AS e, TRY_CAST(box.n AS DOUBLE) AS n
  FROM s),
st AS (
SELECT station_id, regexp_replace(trim(nfc_normalize(station_name)), '\s+', ' ', 'g') AS station_name, kind, lake_id,
       longitude, latitude, buffer_m,
       CASE WHEN buffer_m IS NULL AND w < e AND so < n THEN w END AS box_west,
       CASE WHEN buffer_m IS NULL AND w < e AND so < n THEN so END AS box_south,
       CASE WHEN buffer_m IS NULL AND w < e AND so < n THEN e END AS box_east,
       CASE WHEN buffer_m IS NULL AND w < e AND so < n THEN n END AS box_north,
       outlet_cell_id, merge_into
FROM p),
pos_src AS (SELECT s.*, m.longitude AS lon0, m.latitude AS lat0 FROM st s JOIN monitoring_stations m USING (station_id)),
p_a AS (
  SELECT *, radians(lat0) AS phi, radians(lon0 - 15.0) AS dl FROM pos_src),
p_b AS (
  SELECT *, 0.5 * ln((1 + sin(phi)) / (1 - sin(phi))) - 0.08181919084262149 * 0.5 * ln((1 + 0.08181919084262149 * sin(phi)) / (1 - 0.08181919084262149 * sin(phi))) AS q FROM p_a),
p_c AS (SELECT *, (exp(q) - exp(-q)) / 2 AS t FROM p_b),
p_d AS (
  SELECT *, atan2(t, cos(dl)) AS xi,
         0.5 * ln((1 + sin(dl) / sqrt(1 + t * t)) / (1 - sin(dl) / sqrt(1 + t * t))) AS eta FROM p_c),
p_xy AS (
  SELECT *,
    500000.0 + 6364902.166165086 * (eta + 0.0008377318188192541 * cos(2 * xi) * ((exp(2 * eta) - exp(-2 * eta)) / 2) + 7.608496958699166e-07 * cos(4 * xi) * ((exp(4 * eta) - exp(-4 * eta)) / 2) + 1.2034877875966646e-09 * cos(6 * xi) * ((exp(6 * eta) - exp(-6 * eta)) / 2)) AS px,
    6364902.166165086 * (xi + 0.0008377318188192541 * sin(2 * xi) * ((exp(2 * eta) + exp(-2 * eta)) / 2) + 7.608496958699166e-07 * sin(4 * xi) * ((exp(4 * eta) + exp(-4 * eta)) / 2) + 1.2034877875966646e-09 * sin(6 * xi) * ((exp(6 * eta) + exp(-6 * eta)) / 2)) AS py
  FROM p_d),
corner_src AS (SELECT station_id, box_west AS clon, box_south AS clat FROM st WHERE buffer_m IS NULL AND box_west IS NOT NULL UNION ALL SELECT station_id, box_west AS clon, box_north AS clat FROM st WHERE buffer_m IS NULL AND box_west IS NOT NULL UNION ALL SELECT station_id, box_east AS clon, box_south AS clat FROM st WHERE buffer_m IS NULL AND box_west IS NOT NULL UNION ALL SELECT station_id, box_east AS clon, box_north AS clat FROM st WHERE buffer_m IS NULL AND box_west IS NOT NULL),
c_a AS (
  SELECT *, radians(clat) AS phi, radians(clon - 15.0) AS dl FROM corner_src),
c_b AS (
  SELECT *, 0.5 * ln((1 + sin(phi)) / (1 - sin(phi))) - 0.08181919084262149 * 0.5 * ln((1 + 0.08181919084262149 * sin(phi)) / (1 - 0.08181919084262149 * sin(phi))) AS q FROM c_a),
c_c AS (SELECT *, (exp(q) - exp(-q)) / 2 AS t FROM c_b),
c_d AS (
  SELECT *, atan2(t, cos(dl)) AS xi,
         0.5 * ln((1 + sin(dl) / sqrt(1 + t * t)) / (1 - sin(dl) / sqrt(1 + t * t))) AS eta FROM c_c),
c_xy AS (
  SELECT *,
    500000.0 + 6364902.166165086 * (eta + 0.0008377318188192541 * cos(2 * xi) * ((exp(2 * eta) - exp(-2 * eta)) / 2) + 7.608496958699166e-07 * cos(4 * xi) * ((exp(4 * eta) - exp(-4 * eta)) / 2) + 1.2034877875966646e-09 * cos(6 * xi) * ((exp(6 * eta) - exp(-6 * eta)) / 2)) AS px,
    6364902.166165086 * (xi + 0.0008377318188192541 * sin(2 * xi) * ((exp(2 * eta) + exp(-2 * eta)) / 2) + 7.608496958699166e-07 * sin(4 * xi) * ((exp(4 * eta) + exp(-4 * eta)) / 2) + 1.2034877875966646e-09 * sin(6 * xi) * ((exp(6 * eta) + exp(-6 * eta)) / 2)) AS py
  FROM c_d),
env AS (SELECT station_id, min(px) - 2000 AS xmin, min(py) - 2000 AS ymin, max(px) + 2000 AS xmax, max(py) + 2000 AS ymax
        FROM c_xy GROUP BY station_id),
boxes AS (
  SELECT station_id, px - buffer_m AS xmin, py - buffer_m AS ymin, px + buffer_m AS xmax, py + buffer_m AS ymax
  FROM p_xy WHERE buffer_m IS NOT NULL
  UNION ALL
  SELECT * FROM env)
, g AS (
  SELECT DISTINCT variable, CAST(day AS DATE) AS day, ix, iy, x, y, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM grid_values)
SELECT b.station_id, g.variable, g.day, g.ix, g.iy, g.value
FROM boxes b JOIN g ON g.x BETWEEN b.xmin AND b.xmax AND g.y BETWEEN b.ymin AND b.ymax
WHERE b.xmin < b.xmax AND b.ymin < b.ymax
