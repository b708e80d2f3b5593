WITH ys AS (
  SELECT y.lake_id, CAST(y.year AS INTEGER) AS year, tp_es, tp_ls, chla_es, chla_ls, colour_es, colour_ls,
         cyano_es, cyano_ls, pptn_es, temp_ls
  FROM (
    SELECT lake_id, year(season_end) AS year,
      max(CASE WHEN season = 'summ' THEN tp END) AS tp_es, max(CASE WHEN season = 'aut' THEN tp END) AS tp_ls,
      max(CASE WHEN season = 'summ' THEN chla END) AS chla_es, max(CASE WHEN season = 'aut' THEN chla END) AS chla_ls,
      max(CASE WHEN season = 'summ' THEN colour END) AS colour_es, max(CASE WHEN season = 'aut' THEN colour END) AS colour_ls,
      max(CASE WHEN season = 'summ' THEN cyano_mm3_l END) AS cyano_es, max(CASE WHEN season = 'aut' THEN cyano_mm3_l END) AS cyano_ls,
      max(CASE WHEN season = 'summ' THEN pptn END) AS pptn_es, max(CASE WHEN season = 'aut' THEN temp END) AS temp_ls
    FROM lake_seasons WHERE season IN ('summ', 'aut') GROUP BY 1, 2) y)
SELECT lake_id, year,
  CASE WHEN tp_es IS NULL THEN NULL WHEN tp_es >= 39 THEN 'H' WHEN tp_es >= 29.5 THEN 'M' ELSE 'L' END AS tp_es,
  CASE WHEN tp_ls IS NULL THEN NULL WHEN tp_ls >= 39 THEN 'H' WHEN tp_ls >= 29.5 THEN 'M' WHEN tp_ls >= 20 THEN 'L' ELSE 'VL' END AS tp_ls,
  CASE WHEN chla_es IS NULL THEN NULL WHEN chla_es >= 20 THEN 'H' WHEN chla_es >= 10.5 THEN 'M' ELSE 'L' END AS chla_es,
  CASE WHEN chla_ls IS NULL THEN NULL WHEN chla_ls >= 20 THEN 'H' WHEN chla_ls >= 10.5 THEN 'M' ELSE 'L' END AS chla_ls,
  CASE WHEN colour_es IS NULL THEN NULL WHEN colour_es >= 49.6 THEN 'H' WHEN colour_es >= 27.9 THEN 'M' ELSE 'L' END AS colour_es,
  CASE WHEN colour_ls IS NULL THEN NULL WHEN colour_ls >= 49.6 THEN 'H' WHEN colour_ls >= 27.9 THEN 'M' ELSE 'L' END AS colour_ls,
  CASE WHEN cyano_es IS NULL THEN NULL WHEN cyano_es >= 2 THEN 'H' WHEN cyano_es >= 1 THEN 'M' ELSE 'L' END AS cyano_es,
  CASE WHEN cyano_ls IS NULL THEN NULL WHEN cyano_ls >= 2 THEN 'H' WHEN cyano_ls >= 1 THEN 'M' ELSE 'L' END AS cyano_ls,
  CASE WHEN pptn_es IS NULL THEN NULL WHEN pptn_es >= 220 THEN 'H' ELSE 'L' END AS pptn_es,
  CASE WHEN temp_ls IS NULL THEN NULL WHEN temp_ls >= 10.9 THEN 'H' ELSE 'L' END AS temp_ls
FROM ys
