WITH ys AS (
  SELECT lake_id, CAST(year(season_end) AS INTEGER) AS year,
    max(CASE WHEN season = 'summ' THEN tp END) AS tp_es, max(CASE WHEN season = 'aut' THEN tp END) AS tp_ls,
    max(CASE WHEN season = 'summ' THEN chla END) AS chla_es, max(CASE WHEN season = 'aut' THEN chla END) AS chla_ls,
    max(CASE WHEN season = 'summ' THEN colour END) AS colour_es, max(CASE WHEN season = 'aut' THEN colour END) AS colour_ls,
    max(CASE WHEN season = 'summ' THEN cyano_mm3_l END) AS cyano_es, max(CASE WHEN season = 'aut' THEN cyano_mm3_l END) AS cyano_ls
  FROM lake_seasons WHERE season IN ('summ', 'aut') GROUP BY 1, 2),
pool0 AS (
  SELECT 'tp' AS m, tp_es AS v FROM ys UNION ALL SELECT 'tp', tp_ls FROM ys UNION ALL
  SELECT 'chla', chla_es FROM ys UNION ALL SELECT 'chla', chla_ls FROM ys UNION ALL
  SELECT 'colour', colour_es FROM ys UNION ALL SELECT 'colour', colour_ls FROM ys UNION ALL
  SELECT 'cyano', cyano_es FROM ys UNION ALL SELECT 'cyano', cyano_ls FROM ys),
pool AS (SELECT m, round(v, 9) AS v FROM pool0),
b AS (SELECT m, round(quantile_cont(v, 0.333), 9) AS b1, round(quantile_cont(v, 0.667), 9) AS b2 FROM pool WHERE v IS NOT NULL GROUP BY m),
w AS (
  SELECT max(CASE WHEN m = 'tp' THEN b1 END) AS tp1, max(CASE WHEN m = 'tp' THEN b2 END) AS tp2,
         max(CASE WHEN m = 'chla' THEN b1 END) AS ch1, max(CASE WHEN m = 'chla' THEN b2 END) AS ch2,
         max(CASE WHEN m = 'colour' THEN b1 END) AS co1, max(CASE WHEN m = 'colour' THEN b2 END) AS co2,
         max(CASE WHEN m = 'cyano' THEN b1 END) AS cy1, max(CASE WHEN m = 'cyano' THEN b2 END) AS cy2 FROM b)
SELECT lake_id, year,
  CASE WHEN tp_es IS NULL THEN NULL WHEN round(tp_es, 9) < tp1 THEN 'L' WHEN round(tp_es, 9) < tp2 THEN 'M' ELSE 'H' END AS tp_es,
  CASE WHEN tp_ls IS NULL THEN NULL WHEN round(tp_ls, 9) < tp1 THEN 'L' WHEN round(tp_ls, 9) < tp2 THEN 'M' ELSE 'H' END AS tp_ls,
  CASE WHEN chla_es IS NULL THEN NULL WHEN round(chla_es, 9) < ch1 THEN 'L' WHEN round(chla_es, 9) < ch2 THEN 'M' ELSE 'H' END AS chla_es,
  CASE WHEN chla_ls IS NULL THEN NULL WHEN round(chla_ls, 9) < ch1 THEN 'L' WHEN round(chla_ls, 9) < ch2 THEN 'M' ELSE 'H' END AS chla_ls,
  CASE WHEN colour_es IS NULL THEN NULL WHEN round(colour_es, 9) < co1 THEN 'L' WHEN round(colour_es, 9) < co2 THEN 'M' ELSE 'H' END AS colour_es,
  CASE WHEN colour_ls IS NULL THEN NULL WHEN round(colour_ls, 9) < co1 THEN 'L' WHEN round(colour_ls, 9) < co2 THEN 'M' ELSE 'H' END AS colour_ls,
  CASE WHEN cyano_es IS NULL THEN NULL WHEN round(cyano_es, 9) < cy1 THEN 'L' WHEN round(cyano_es, 9) < cy2 THEN 'M' ELSE 'H' END AS cyano_es,
  CASE WHEN cyano_ls IS NULL THEN NULL WHEN round(cyano_ls, 9) < cy1 THEN 'L' WHEN round(cyano_ls, 9) < cy2 THEN 'M' ELSE 'H' END AS cyano_ls
FROM ys, w
