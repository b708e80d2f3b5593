WITH s AS (SELECT lake_id, month_end AS ds FROM lake_monthly WHERE chla IS NOT NULL),
b AS (SELECT lake_id, min(ds) AS start, max(ds) AS "end" FROM s GROUP BY lake_id),
c AS (
  SELECT lake_id, CAST("end" - INTERVAL 180 DAY - INTERVAL (90 * k) DAY AS DATE) AS cutoff, start
  FROM b, (SELECT unnest(range(0, 400)) AS k) r),
v AS (
  SELECT c.lake_id, c.cutoff FROM c JOIN s ON s.lake_id = c.lake_id
  WHERE c.cutoff > CAST(c.start + INTERVAL 3650 DAY AS DATE)
  GROUP BY c.lake_id, c.cutoff
  HAVING count(*) FILTER (WHERE s.ds > c.cutoff AND s.ds <= CAST(c.cutoff + INTERVAL 180 DAY AS DATE)) > 0),
tr AS (SELECT lake_id, month_end AS ds, temp AS x, ln(chla) AS y FROM lake_monthly WHERE chla > 0 AND temp IS NOT NULL),
fit AS (
  SELECT v.lake_id, v.cutoff, regr_slope(tr.y, tr.x) AS slope, regr_intercept(tr.y, tr.x) AS intercept
  FROM v JOIN tr ON tr.lake_id = v.lake_id AND tr.ds <= v.cutoff
  GROUP BY v.lake_id, v.cutoff HAVING count(*) >= 2 AND regr_sxx(tr.y, tr.x) > 0),
te AS (SELECT lake_id, month_end AS ds, chla AS y, temp FROM lake_monthly WHERE chla IS NOT NULL AND temp IS NOT NULL)
SELECT f.lake_id, f.cutoff, te.ds, te.y, exp(f.intercept + f.slope * te.temp) AS yhat,
       CAST(date_diff('day', f.cutoff, te.ds) AS INTEGER) AS horizon_days
FROM fit f JOIN te ON te.lake_id = f.lake_id AND te.ds > f.cutoff AND te.ds <= CAST(f.cutoff + INTERVAL 180 DAY AS DATE)
