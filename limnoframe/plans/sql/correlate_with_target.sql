WITH long AS (
  SELECT lake_id, 'tp' AS feature, tp AS x, chla AS y FROM lake_monthly UNION ALL
  SELECT lake_id, 'colour', colour, chla FROM lake_monthly UNION ALL
  SELECT lake_id, 'cyano_mm3_l', cyano_mm3_l, chla FROM lake_monthly UNION ALL
  SELECT lake_id, 'temp', temp, chla FROM lake_monthly UNION ALL
  SELECT lake_id, 'wind', wind, chla FROM lake_monthly UNION ALL
  SELECT lake_id, 'pptn', pptn, chla FROM lake_monthly UNION ALL
  SELECT lake_id, 'q', q, chla FROM lake_monthly),
agg AS (
  SELECT lake_id, feature, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM long GROUP BY 1, 2),
r AS (
  SELECT lake_id, feature, n,
         CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM agg)
SELECT lake_id, feature, n, r,
       CAST(row_number() OVER (PARTITION BY lake_id ORDER BY r ASC NULLS LAST, feature) AS INTEGER) AS rank
FROM r
