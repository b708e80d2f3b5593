WITH s AS (
  SELECT *, trim(buffer) AS b,
         regexp_extract(limits, '^\s*BOX\(\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*\s\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*\s\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*\)\s*$',
                        ['w', 's', 'e', 'n']) AS box
  FROM monitoring_stations WHERE epsg = 4326),
p AS (
  SELECT *, CASE WHEN regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS buffer_m,
         TRY_CAST(box.w AS DOUBLE) AS w, TRY_CAST(box.s AS DOUBLE) AS so, TRY_CAST(box.e AS DOUBLE) AS e, TRY_CAST(box.n AS DOUBLE) AS n
  FROM s)
SELECT station_id, regexp_replace(trim(nfc_normalize(station_name)), '\s+', ' ', 'g') AS station_name, kind, lake_id,
       longitude, latitude, buffer_m,
       CASE WHEN buffer_m IS NULL AND w < e AND so < n THEN w END AS box_west,
       CASE WHEN buffer_m IS NULL AND w < e AND so < n THEN so END AS box_south,
       CASE WHEN buffer_m IS NULL AND w < e AND so < n THEN e END AS box_east,
       CASE WHEN buffer_m IS NULL AND w < e AND so < n THEN n END AS box_north,
       outlet_cell_id, merge_into
FROM p
