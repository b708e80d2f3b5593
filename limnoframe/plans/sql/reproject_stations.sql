-- Transverse Mercator (Krueger series) on WGS84, UTM zone 33N; constants derived from a = 6378137, 1/f = 298.257223563, k0 = 0.9996.
WITH p_a AS (
  SELECT *, radians(latitude) AS phi, radians(longitude - 15.0) AS dl FROM monitoring_stations),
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
  FROM p_d)
SELECT station_id,
       CASE WHEN epsg = 4326 THEN px WHEN epsg = 32633 THEN longitude END AS x,
       CASE WHEN epsg = 4326 THEN py WHEN epsg = 32633 THEN latitude END AS y
FROM p_xy
