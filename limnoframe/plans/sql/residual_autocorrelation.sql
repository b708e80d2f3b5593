WITH r AS (SELECT lake_id, month_end, ln(chla) AS ly, temp FROM lake_monthly WHERE chla > 0 AND temp IS NOT NULL),
f AS (SELECT lake_id, regr_slope(ly, temp) AS slope, regr_intercept(ly, temp) AS intercept
      FROM r GROUP BY lake_id HAVING count(*) >= 3 AND regr_sxx(ly, temp) > 0),
e AS (
  SELECT r.lake_id, row_number() OVER (PARTITION BY r.lake_id ORDER BY r.month_end) AS t,
         r.ly - (f.intercept + f.slope * r.temp) AS e
  FROM r JOIN f ON f.lake_id = r.lake_id),
d AS (SELECT lake_id, t, e - avg(e) OVER (PARTITION BY lake_id) AS d, count(*) OVER (PARTITION BY lake_id) AS n FROM e),
den AS (SELECT lake_id, max(n) AS n, sum(d * d) AS den FROM d GROUP BY lake_id),
lags AS (SELECT unnest(range(1, 13)) AS k)
SELECT den.lake_id, CAST(lags.k AS INTEGER) AS lag,
       CASE WHEN den.den <> 0 THEN coalesce((SELECT sum(a.d * b.d) FROM d a JOIN d b
                 ON b.lake_id = a.lake_id AND b.t = a.t + lags.k WHERE a.lake_id = den.lake_id), 0) / den.den END AS acf
FROM den, lags WHERE lags.k < den.n
