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
LEFT JOIN lake_winter w ON w.lake_id = y.lake_id AND w.year = y.year
