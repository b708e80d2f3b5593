WITH ys AS (
SELECT y.lake_id, CAST(y.year AS INTEGER) AS year, tp_es, tp_ls, chla_es, chla_ls, colour_es, colour_ls,
       cyano_es, cyano_ls, temp_es, temp_ls, pptn_es, pptn_ls, w.winter_pptn
FROM (
  SELECT lake_id, year(season_end) AS year,
    max(CASE WHEN season = 'summ' THEN tp END) AS tp_es, max(CASE WHEN season = 'aut' THEN tp END) AS tp_ls,
    max(CASE WHEN season = 'summ' THEN chla END) AS chla_es, max(CASE WHEN season = 'aut' THEN chla END) AS chla_ls,
    max(CASE WHEN season = 'summ' THEN colour END) AS colour_es, max(CASE WHEN season = 'aut' THEN colour END) AS colour_ls,
    max(CASE WHEN season = 'summ' THEN cyano_mm3_l END) AS cyano_es, max(CASE WHEN season = 'aut' THEN cyano_mm3_l END) AS cyano_ls,
    max(CASE WHEN season = 'summ' THEN temp END) AS temp_es, max(CASE WHEN season = 'aut' THEN temp END) AS temp_ls,
    max(CASE WHEN season = 'summ' THEN pptn END) AS pptn_es, max(CASE WHEN season = 'aut' THEN pptn END) AS pptn_ls
  FROM lake_seasons WHERE season IN ('summ', 'aut') GROUP BY 1, 2) y
LEFT JOIN lake_winter w ON w.lake_id = y.lake_id AND w.year = y.year)
  SELECT 'pptn_es' AS node, 'intercept' AS term, avg(pptn_es) AS coef,
         CASE WHEN count(*) >= 2 THEN stddev_samp(pptn_es) END AS sd, count(*) AS n FROM ys WHERE pptn_es IS NOT NULL
UNION ALL
  SELECT 'tp_es', 'intercept', CASE WHEN sxx > 0 THEN a END, CASE WHEN sxx > 0 THEN CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END END, n FROM (SELECT count(*) AS n, regr_slope(tp_es, pptn_es) AS b, regr_intercept(tp_es, pptn_es) AS a, regr_sxx(tp_es, pptn_es) AS sxx, regr_syy(tp_es, pptn_es) AS syy, regr_sxy(tp_es, pptn_es) AS sxy FROM ys WHERE tp_es IS NOT NULL AND pptn_es IS NOT NULL) stp_es
UNION ALL
  SELECT 'tp_es', 'pptn_es', CASE WHEN sxx > 0 THEN b END, CASE WHEN sxx > 0 THEN CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END END, n FROM (SELECT count(*) AS n, regr_slope(tp_es, pptn_es) AS b, regr_intercept(tp_es, pptn_es) AS a, regr_sxx(tp_es, pptn_es) AS sxx, regr_syy(tp_es, pptn_es) AS syy, regr_sxy(tp_es, pptn_es) AS sxy FROM ys WHERE tp_es IS NOT NULL AND pptn_es IS NOT NULL) ttp_es
UNION ALL
  SELECT 'colour_es', 'intercept', CASE WHEN sxx > 0 THEN a END, CASE WHEN sxx > 0 THEN CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END END, n FROM (SELECT count(*) AS n, regr_slope(colour_es, pptn_es) AS b, regr_intercept(colour_es, pptn_es) AS a, regr_sxx(colour_es, pptn_es) AS sxx, regr_syy(colour_es, pptn_es) AS syy, regr_sxy(colour_es, pptn_es) AS sxy FROM ys WHERE colour_es IS NOT NULL AND pptn_es IS NOT NULL) scolour_es
UNION ALL
  SELECT 'colour_es', 'pptn_es', CASE WHEN sxx > 0 THEN b END, CASE WHEN sxx > 0 THEN CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END END, n FROM (SELECT count(*) AS n, regr_slope(colour_es, pptn_es) AS b, regr_intercept(colour_es, pptn_es) AS a, regr_sxx(colour_es, pptn_es) AS sxx, regr_syy(colour_es, pptn_es) AS syy, regr_sxy(colour_es, pptn_es) AS sxy FROM ys WHERE colour_es IS NOT NULL AND pptn_es IS NOT NULL) tcolour_es
UNION ALL
  SELECT 'chla_es', 'intercept', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN my - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * m1 - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * m2 END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(chla_es) AS my, avg(colour_es) AS m1, avg(tp_es) AS m2, regr_sxx(chla_es, colour_es) AS s11, regr_sxx(chla_es, tp_es) AS s22, regr_sxy(tp_es, colour_es) AS s12, regr_sxy(chla_es, colour_es) AS s1y, regr_sxy(chla_es, tp_es) AS s2y, regr_syy(chla_es, colour_es) AS syy FROM ys WHERE chla_es IS NOT NULL AND colour_es IS NOT NULL AND tp_es IS NOT NULL) achla_es
UNION ALL
  SELECT 'chla_es', 'colour_es', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(chla_es) AS my, avg(colour_es) AS m1, avg(tp_es) AS m2, regr_sxx(chla_es, colour_es) AS s11, regr_sxx(chla_es, tp_es) AS s22, regr_sxy(tp_es, colour_es) AS s12, regr_sxy(chla_es, colour_es) AS s1y, regr_sxy(chla_es, tp_es) AS s2y, regr_syy(chla_es, colour_es) AS syy FROM ys WHERE chla_es IS NOT NULL AND colour_es IS NOT NULL AND tp_es IS NOT NULL) bchla_es
UNION ALL
  SELECT 'chla_es', 'tp_es', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(chla_es) AS my, avg(colour_es) AS m1, avg(tp_es) AS m2, regr_sxx(chla_es, colour_es) AS s11, regr_sxx(chla_es, tp_es) AS s22, regr_sxy(tp_es, colour_es) AS s12, regr_sxy(chla_es, colour_es) AS s1y, regr_sxy(chla_es, tp_es) AS s2y, regr_syy(chla_es, colour_es) AS syy FROM ys WHERE chla_es IS NOT NULL AND colour_es IS NOT NULL AND tp_es IS NOT NULL) cchla_es
UNION ALL
  SELECT 'tp_ls', 'intercept', CASE WHEN sxx > 0 THEN a END, CASE WHEN sxx > 0 THEN CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END END, n FROM (SELECT count(*) AS n, regr_slope(tp_ls, tp_es) AS b, regr_intercept(tp_ls, tp_es) AS a, regr_sxx(tp_ls, tp_es) AS sxx, regr_syy(tp_ls, tp_es) AS syy, regr_sxy(tp_ls, tp_es) AS sxy FROM ys WHERE tp_ls IS NOT NULL AND tp_es IS NOT NULL) stp_ls
UNION ALL
  SELECT 'tp_ls', 'tp_es', CASE WHEN sxx > 0 THEN b END, CASE WHEN sxx > 0 THEN CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END END, n FROM (SELECT count(*) AS n, regr_slope(tp_ls, tp_es) AS b, regr_intercept(tp_ls, tp_es) AS a, regr_sxx(tp_ls, tp_es) AS sxx, regr_syy(tp_ls, tp_es) AS syy, regr_sxy(tp_ls, tp_es) AS sxy FROM ys WHERE tp_ls IS NOT NULL AND tp_es IS NOT NULL) ttp_ls
UNION ALL
  SELECT 'chla_ls', 'intercept', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN my - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * m1 - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * m2 END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(chla_ls) AS my, avg(temp_ls) AS m1, avg(tp_ls) AS m2, regr_sxx(chla_ls, temp_ls) AS s11, regr_sxx(chla_ls, tp_ls) AS s22, regr_sxy(tp_ls, temp_ls) AS s12, regr_sxy(chla_ls, temp_ls) AS s1y, regr_sxy(chla_ls, tp_ls) AS s2y, regr_syy(chla_ls, temp_ls) AS syy FROM ys WHERE chla_ls IS NOT NULL AND temp_ls IS NOT NULL AND tp_ls IS NOT NULL) achla_ls
UNION ALL
  SELECT 'chla_ls', 'temp_ls', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(chla_ls) AS my, avg(temp_ls) AS m1, avg(tp_ls) AS m2, regr_sxx(chla_ls, temp_ls) AS s11, regr_sxx(chla_ls, tp_ls) AS s22, regr_sxy(tp_ls, temp_ls) AS s12, regr_sxy(chla_ls, temp_ls) AS s1y, regr_sxy(chla_ls, tp_ls) AS s2y, regr_syy(chla_ls, temp_ls) AS syy FROM ys WHERE chla_ls IS NOT NULL AND temp_ls IS NOT NULL AND tp_ls IS NOT NULL) bchla_ls
UNION ALL
  SELECT 'chla_ls', 'tp_ls', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(chla_ls) AS my, avg(temp_ls) AS m1, avg(tp_ls) AS m2, regr_sxx(chla_ls, temp_ls) AS s11, regr_sxx(chla_ls, tp_ls) AS s22, regr_sxy(tp_ls, temp_ls) AS s12, regr_sxy(chla_ls, temp_ls) AS s1y, regr_sxy(chla_ls, tp_ls) AS s2y, regr_syy(chla_ls, temp_ls) AS syy FROM ys WHERE chla_ls IS NOT NULL AND temp_ls IS NOT NULL AND tp_ls IS NOT NULL) cchla_ls
UNION ALL
  SELECT 'temp_ls' AS node, 'intercept' AS term, avg(temp_ls) AS coef,
         CASE WHEN count(*) >= 2 THEN stddev_samp(temp_ls) END AS sd, count(*) AS n FROM ys WHERE temp_ls IS NOT NULL
UNION ALL
  SELECT 'cyano_es', 'intercept', CASE WHEN sxx > 0 THEN a END, CASE WHEN sxx > 0 THEN CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END END, n FROM (SELECT count(*) AS n, regr_slope(cyano_es, chla_es) AS b, regr_intercept(cyano_es, chla_es) AS a, regr_sxx(cyano_es, chla_es) AS sxx, regr_syy(cyano_es, chla_es) AS syy, regr_sxy(cyano_es, chla_es) AS sxy FROM ys WHERE cyano_es IS NOT NULL AND chla_es IS NOT NULL) scyano_es
UNION ALL
  SELECT 'cyano_es', 'chla_es', CASE WHEN sxx > 0 THEN b END, CASE WHEN sxx > 0 THEN CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END END, n FROM (SELECT count(*) AS n, regr_slope(cyano_es, chla_es) AS b, regr_intercept(cyano_es, chla_es) AS a, regr_sxx(cyano_es, chla_es) AS sxx, regr_syy(cyano_es, chla_es) AS syy, regr_sxy(cyano_es, chla_es) AS sxy FROM ys WHERE cyano_es IS NOT NULL AND chla_es IS NOT NULL) tcyano_es
UNION ALL
  SELECT 'cyano_ls', 'intercept', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN my - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * m1 - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * m2 END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(cyano_ls) AS my, avg(chla_ls) AS m1, avg(cyano_es) AS m2, regr_sxx(cyano_ls, chla_ls) AS s11, regr_sxx(cyano_ls, cyano_es) AS s22, regr_sxy(cyano_es, chla_ls) AS s12, regr_sxy(cyano_ls, chla_ls) AS s1y, regr_sxy(cyano_ls, cyano_es) AS s2y, regr_syy(cyano_ls, chla_ls) AS syy FROM ys WHERE cyano_ls IS NOT NULL AND chla_ls IS NOT NULL AND cyano_es IS NOT NULL) acyano_ls
UNION ALL
  SELECT 'cyano_ls', 'chla_ls', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(cyano_ls) AS my, avg(chla_ls) AS m1, avg(cyano_es) AS m2, regr_sxx(cyano_ls, chla_ls) AS s11, regr_sxx(cyano_ls, cyano_es) AS s22, regr_sxy(cyano_es, chla_ls) AS s12, regr_sxy(cyano_ls, chla_ls) AS s1y, regr_sxy(cyano_ls, cyano_es) AS s2y, regr_syy(cyano_ls, chla_ls) AS syy FROM ys WHERE cyano_ls IS NOT NULL AND chla_ls IS NOT NULL AND cyano_es IS NOT NULL) bcyano_ls
UNION ALL
  SELECT 'cyano_ls', 'cyano_es', CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END, CASE WHEN abs((s11 * s22 - s12 * s12)) > 1e-9 * greatest(s11 * s22, 1e-300) THEN CASE WHEN n > 3 THEN sqrt(greatest(syy - ((s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)) * s1y - ((s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)) * s2y, 0) / (n - 3)) END END, n FROM (SELECT count(*) AS n, avg(cyano_ls) AS my, avg(chla_ls) AS m1, avg(cyano_es) AS m2, regr_sxx(cyano_ls, chla_ls) AS s11, regr_sxx(cyano_ls, cyano_es) AS s22, regr_sxy(cyano_es, chla_ls) AS s12, regr_sxy(cyano_ls, chla_ls) AS s1y, regr_sxy(cyano_ls, cyano_es) AS s2y, regr_syy(cyano_ls, chla_ls) AS syy FROM ys WHERE cyano_ls IS NOT NULL AND chla_ls IS NOT NULL AND cyano_es IS NOT NULL) ccyano_ls
