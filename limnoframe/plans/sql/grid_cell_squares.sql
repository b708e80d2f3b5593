SELECT ix, iy, 250000.0 + 1000.0 * ix AS xmin, 6550000.0 + 1000.0 * iy AS ymin,
       250000.0 + 1000.0 * ix + 1000.0 AS xmax, 6550000.0 + 1000.0 * iy + 1000.0 AS ymax,
       count(DISTINCT CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN day END) AS n_days
FROM grid_values GROUP BY ix, iy
