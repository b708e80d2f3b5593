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
    FROM lake_seasons WHERE season IN ('summ', 'aut') GROUP BY 1, 2) y),
labels AS (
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
FROM ys),
complete AS (SELECT * FROM labels WHERE pptn_es IS NOT NULL AND tp_es IS NOT NULL AND colour_es IS NOT NULL AND chla_es IS NOT NULL AND tp_ls IS NOT NULL AND chla_ls IS NOT NULL AND temp_ls IS NOT NULL AND cyano_es IS NOT NULL AND cyano_ls IS NOT NULL),
nrows AS (SELECT count(*) AS n FROM complete),
fam AS (
  SELECT 'G' AS graph, 'pptn_es' AS node, 2 AS r, 1 AS q, '' AS pkey, pptn_es AS state FROM complete
  UNION ALL
  SELECT 'G' AS graph, 'tp_es' AS node, 3 AS r, 2 AS q, pptn_es AS pkey, tp_es AS state FROM complete
  UNION ALL
  SELECT 'G' AS graph, 'colour_es' AS node, 3 AS r, 2 AS q, pptn_es AS pkey, colour_es AS state FROM complete
  UNION ALL
  SELECT 'G' AS graph, 'chla_es' AS node, 3 AS r, 9 AS q, colour_es || ';' || tp_es AS pkey, chla_es AS state FROM complete
  UNION ALL
  SELECT 'G' AS graph, 'tp_ls' AS node, 4 AS r, 3 AS q, tp_es AS pkey, tp_ls AS state FROM complete
  UNION ALL
  SELECT 'G' AS graph, 'chla_ls' AS node, 3 AS r, 8 AS q, temp_ls || ';' || tp_ls AS pkey, chla_ls AS state FROM complete
  UNION ALL
  SELECT 'G' AS graph, 'temp_ls' AS node, 2 AS r, 1 AS q, '' AS pkey, temp_ls AS state FROM complete
  UNION ALL
  SELECT 'G' AS graph, 'cyano_es' AS node, 3 AS r, 3 AS q, chla_es AS pkey, cyano_es AS state FROM complete
  UNION ALL
  SELECT 'G' AS graph, 'cyano_ls' AS node, 3 AS r, 9 AS q, chla_ls || ';' || cyano_es AS pkey, cyano_ls AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'pptn_es' AS node, 2 AS r, 1 AS q, '' AS pkey, pptn_es AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'tp_es' AS node, 3 AS r, 2 AS q, pptn_es AS pkey, tp_es AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'colour_es' AS node, 3 AS r, 2 AS q, pptn_es AS pkey, colour_es AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'chla_es' AS node, 3 AS r, 3 AS q, colour_es AS pkey, chla_es AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'tp_ls' AS node, 4 AS r, 3 AS q, tp_es AS pkey, tp_ls AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'chla_ls' AS node, 3 AS r, 8 AS q, temp_ls || ';' || tp_ls AS pkey, chla_ls AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'temp_ls' AS node, 2 AS r, 1 AS q, '' AS pkey, temp_ls AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'cyano_es' AS node, 3 AS r, 3 AS q, chla_es AS pkey, cyano_es AS state FROM complete
  UNION ALL
  SELECT 'drop_tp_chla' AS graph, 'cyano_ls' AS node, 3 AS r, 9 AS q, chla_ls || ';' || cyano_es AS pkey, cyano_ls AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'pptn_es' AS node, 2 AS r, 1 AS q, '' AS pkey, pptn_es AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'tp_es' AS node, 3 AS r, 2 AS q, pptn_es AS pkey, tp_es AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'colour_es' AS node, 3 AS r, 2 AS q, pptn_es AS pkey, colour_es AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'chla_es' AS node, 3 AS r, 27 AS q, colour_es || ';' || cyano_es || ';' || tp_es AS pkey, chla_es AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'tp_ls' AS node, 4 AS r, 3 AS q, tp_es AS pkey, tp_ls AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'chla_ls' AS node, 3 AS r, 8 AS q, temp_ls || ';' || tp_ls AS pkey, chla_ls AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'temp_ls' AS node, 2 AS r, 1 AS q, '' AS pkey, temp_ls AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'cyano_es' AS node, 3 AS r, 1 AS q, '' AS pkey, cyano_es AS state FROM complete
  UNION ALL
  SELECT 'rev_chla_cyano' AS graph, 'cyano_ls' AS node, 3 AS r, 9 AS q, chla_ls || ';' || cyano_es AS pkey, cyano_ls AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'pptn_es' AS node, 2 AS r, 1 AS q, '' AS pkey, pptn_es AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'tp_es' AS node, 3 AS r, 2 AS q, pptn_es AS pkey, tp_es AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'colour_es' AS node, 3 AS r, 2 AS q, pptn_es AS pkey, colour_es AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'chla_es' AS node, 3 AS r, 9 AS q, colour_es || ';' || tp_es AS pkey, chla_es AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'tp_ls' AS node, 4 AS r, 3 AS q, tp_es AS pkey, tp_ls AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'chla_ls' AS node, 3 AS r, 8 AS q, temp_ls || ';' || tp_ls AS pkey, chla_ls AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'temp_ls' AS node, 2 AS r, 1 AS q, '' AS pkey, temp_ls AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'cyano_es' AS node, 3 AS r, 3 AS q, chla_es AS pkey, cyano_es AS state FROM complete
  UNION ALL
  SELECT 'add_temp_cyano' AS graph, 'cyano_ls' AS node, 3 AS r, 18 AS q, chla_ls || ';' || cyano_es || ';' || temp_ls AS pkey, cyano_ls AS state FROM complete),
nijk AS (SELECT graph, node, r, q, pkey, state, count(*) AS nijk FROM fam GROUP BY ALL),
nij AS (SELECT graph, node, r, q, pkey, sum(nijk) AS nij FROM nijk GROUP BY ALL),
ll AS (SELECT k.graph, sum(k.nijk * ln(k.nijk / j.nij)) AS loglik
       FROM nijk k JOIN nij j USING (graph, node, r, q, pkey) GROUP BY k.graph),
dims(graph, d) AS (VALUES ('G', 77), ('drop_tp_chla', 65), ('rev_chla_cyano', 109), ('add_temp_cyano', 95)),
bde_j AS (SELECT graph, sum(lgamma(1.0 / q) - lgamma(1.0 / q + nij)) AS s FROM nij GROUP BY graph),
bde_k AS (SELECT graph, sum(lgamma(1.0 / (r * q) + nijk) - lgamma(1.0 / (r * q))) AS s FROM nijk GROUP BY graph)
SELECT dims.graph, coalesce(ll.loglik, 0.0) AS loglik, coalesce(ll.loglik, 0.0) - dims.d AS aic,
       coalesce(ll.loglik, 0.0) - CASE WHEN nrows.n > 0 THEN dims.d * ln(nrows.n) / 2 ELSE 0 END AS bic,
       coalesce(bde_j.s, 0.0) + coalesce(bde_k.s, 0.0) AS bde
FROM dims LEFT JOIN ll USING (graph) LEFT JOIN bde_j USING (graph) LEFT JOIN bde_k USING (graph), nrows
