SELECT DISTINCT variable, CAST(day AS DATE) AS day, ix, iy, x, y, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM grid_values
