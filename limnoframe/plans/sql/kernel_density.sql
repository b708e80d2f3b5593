WITH r AS (SELECT lake_id, month_end, ln(chla) AS ly, temp FROM lake_monthly WHERE chla > 0 AND temp IS NOT NULL),
f AS (SELECT lake_id, regr_slope(ly, temp) AS slope, regr_intercept(ly, temp) AS intercept
      FROM r GROUP BY lake_id HAVING count(*) >= 3 AND regr_sxx(ly, temp) > 0),
e AS (SELECT r.lake_id, r.ly - (f.intercept + f.slope * r.temp) AS e FROM r JOIN f ON f.lake_id = r.lake_id),
st AS (SELECT lake_id, count(*) AS n, stddev_samp(e) AS s, min(e) AS lo, max(e) AS hi FROM e GROUP BY lake_id),
h AS (SELECT *, s * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND s > 0),
p AS (SELECT h.lake_id, h.n, h.h, k.point,
             h.lo - 3 * h.h + k.point * (h.hi - h.lo + 6 * h.h) / 100 AS x
      FROM h, (SELECT unnest(range(0, 101)) AS point) k)
SELECT p.lake_id, CAST(p.point AS INTEGER) AS point, p.x,
       sum(exp(-0.5 * ((p.x - e.e) / p.h) * ((p.x - e.e) / p.h)) / sqrt(2 * pi())) / (p.n * p.h) AS density
FROM p JOIN e ON e.lake_id = p.lake_id
GROUP BY p.lake_id, p.point, p.x, p.n, p.h
