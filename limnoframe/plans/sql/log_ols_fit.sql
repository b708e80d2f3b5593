WITH r AS (SELECT lake_id, month_end, chla, temp, ln(chla) AS ly FROM lake_monthly WHERE chla > 0 AND temp IS NOT NULL),
f AS (
  SELECT lake_id, count(*) AS n, regr_slope(ly, temp) AS slope, regr_intercept(ly, temp) AS intercept,
         regr_sxx(ly, temp) AS sxx, regr_syy(ly, temp) AS syy, regr_sxy(ly, temp) AS sxy, avg(temp) AS mx
  FROM r GROUP BY lake_id HAVING count(*) >= 3 AND regr_sxx(ly, temp) > 0)
SELECT r.lake_id, r.month_end, r.chla, r.temp, exp(f.intercept + f.slope * r.temp) AS fitted,
       r.ly - (f.intercept + f.slope * r.temp) AS residual, f.slope, f.intercept,
       sqrt(greatest(f.syy - f.sxy * f.sxy / f.sxx, 0) / (f.n - 2) / f.sxx) AS se_slope,
       sqrt(greatest(f.syy - f.sxy * f.sxy / f.sxx, 0) / (f.n - 2) * (1.0 / f.n + f.mx * f.mx / f.sxx)) AS se_intercept,
       CASE WHEN f.syy > 0 THEN f.sxy * f.sxy / (f.sxx * f.syy) ELSE 1.0 END AS r2
FROM r JOIN f ON f.lake_id = r.lake_id
