WITH g AS (SELECT variable, CAST(month(day) AS INTEGER) AS month, value FROM (
             SELECT DISTINCT variable, day, ix, iy, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
             FROM grid_values) d WHERE value IS NOT NULL),
r AS (SELECT variable, month, min(value) AS lo, max(value) AS hi, count(*) AS total FROM g GROUP BY 1, 2),
b AS (
  SELECT g.variable, g.month,
         CASE WHEN r.hi > r.lo THEN least(CAST(floor((g.value - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER) + 1, 20) ELSE 1 END AS bin
  FROM g JOIN r ON r.variable = g.variable AND r.month = g.month),
c AS (SELECT variable, month, bin, count(*) AS cnt FROM b GROUP BY 1, 2, 3)
SELECT r.variable, r.month, CAST(k.bin AS INTEGER) AS bin, r.lo, r.hi, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
       CASE WHEN r.hi > r.lo THEN coalesce(c.cnt, 0) / (r.total * ((r.hi - r.lo) / 20)) END AS density
FROM r, (SELECT unnest(range(1, 21)) AS bin) k
LEFT JOIN c ON c.variable = r.variable AND c.month = r.month AND c.bin = k.bin
