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
lv_pptn_es AS (SELECT unnest(['L', 'H']) AS s),
lv_tp_es AS (SELECT unnest(['L', 'M', 'H']) AS s),
lv_colour_es AS (SELECT unnest(['L', 'M', 'H']) AS s),
lv_chla_es AS (SELECT unnest(['L', 'M', 'H']) AS s),
lv_tp_ls AS (SELECT unnest(['VL', 'L', 'M', 'H']) AS s),
lv_chla_ls AS (SELECT unnest(['L', 'M', 'H']) AS s),
lv_temp_ls AS (SELECT unnest(['L', 'H']) AS s),
lv_cyano_es AS (SELECT unnest(['L', 'M', 'H']) AS s),
lv_cyano_ls AS (SELECT unnest(['L', 'M', 'H']) AS s),
complete AS (SELECT * FROM labels WHERE pptn_es IS NOT NULL AND tp_es IS NOT NULL AND colour_es IS NOT NULL AND chla_es IS NOT NULL AND tp_ls IS NOT NULL AND chla_ls IS NOT NULL AND temp_ls IS NOT NULL AND cyano_es IS NOT NULL AND cyano_ls IS NOT NULL),
folded AS (SELECT *, CAST((row_number() OVER (ORDER BY lake_id, year) - 1) % 10 AS INTEGER) AS fold FROM complete),
fam AS (
  SELECT fold, lake_id, year, 'pptn_es' AS node, '' AS parent_states, pptn_es AS state FROM folded
  UNION ALL
  SELECT fold, lake_id, year, 'tp_es' AS node, 'pptn_es=' || pptn_es AS parent_states, tp_es AS state FROM folded
  UNION ALL
  SELECT fold, lake_id, year, 'colour_es' AS node, 'pptn_es=' || pptn_es AS parent_states, colour_es AS state FROM folded
  UNION ALL
  SELECT fold, lake_id, year, 'chla_es' AS node, 'colour_es=' || colour_es || ';' || 'tp_es=' || tp_es AS parent_states, chla_es AS state FROM folded
  UNION ALL
  SELECT fold, lake_id, year, 'tp_ls' AS node, 'tp_es=' || tp_es AS parent_states, tp_ls AS state FROM folded
  UNION ALL
  SELECT fold, lake_id, year, 'chla_ls' AS node, 'temp_ls=' || temp_ls || ';' || 'tp_ls=' || tp_ls AS parent_states, chla_ls AS state FROM folded
  UNION ALL
  SELECT fold, lake_id, year, 'temp_ls' AS node, '' AS parent_states, temp_ls AS state FROM folded
  UNION ALL
  SELECT fold, lake_id, year, 'cyano_es' AS node, 'chla_es=' || chla_es AS parent_states, cyano_es AS state FROM folded
  UNION ALL
  SELECT fold, lake_id, year, 'cyano_ls' AS node, 'chla_ls=' || chla_ls || ';' || 'cyano_es=' || cyano_es AS parent_states, cyano_ls AS state FROM folded),
grid AS (
  SELECT 'pptn_es' AS node, '' AS parent_states, st.s AS state, 2 AS r, 1 AS q FROM lv_pptn_es st
  UNION ALL
  SELECT 'tp_es' AS node, 'pptn_es=' || g0.s AS parent_states, st.s AS state, 3 AS r, 2 AS q FROM lv_pptn_es g0, lv_tp_es st
  UNION ALL
  SELECT 'colour_es' AS node, 'pptn_es=' || g0.s AS parent_states, st.s AS state, 3 AS r, 2 AS q FROM lv_pptn_es g0, lv_colour_es st
  UNION ALL
  SELECT 'chla_es' AS node, 'colour_es=' || g0.s || ';' || 'tp_es=' || g1.s AS parent_states, st.s AS state, 3 AS r, 9 AS q FROM lv_colour_es g0, lv_tp_es g1, lv_chla_es st
  UNION ALL
  SELECT 'tp_ls' AS node, 'tp_es=' || g0.s AS parent_states, st.s AS state, 4 AS r, 3 AS q FROM lv_tp_es g0, lv_tp_ls st
  UNION ALL
  SELECT 'chla_ls' AS node, 'temp_ls=' || g0.s || ';' || 'tp_ls=' || g1.s AS parent_states, st.s AS state, 3 AS r, 8 AS q FROM lv_temp_ls g0, lv_tp_ls g1, lv_chla_ls st
  UNION ALL
  SELECT 'temp_ls' AS node, '' AS parent_states, st.s AS state, 2 AS r, 1 AS q FROM lv_temp_ls st
  UNION ALL
  SELECT 'cyano_es' AS node, 'chla_es=' || g0.s AS parent_states, st.s AS state, 3 AS r, 3 AS q FROM lv_chla_es g0, lv_cyano_es st
  UNION ALL
  SELECT 'cyano_ls' AS node, 'chla_ls=' || g0.s || ';' || 'cyano_es=' || g1.s AS parent_states, st.s AS state, 3 AS r, 9 AS q FROM lv_chla_ls g0, lv_cyano_es g1, lv_cyano_ls st),
folds AS (SELECT DISTINCT fold FROM folded),
total AS (SELECT node, parent_states, state, count(*) AS n FROM fam GROUP BY 1, 2, 3),
per_fold AS (SELECT fold, node, parent_states, state, count(*) AS nf FROM fam GROUP BY 1, 2, 3, 4),
train AS (
  SELECT f.fold, g.node, g.parent_states, g.state, g.r, g.q,
         coalesce(t.n, 0) - coalesce(p.nf, 0) AS n
  FROM grid g CROSS JOIN folds f
  LEFT JOIN total t ON t.node = g.node AND t.parent_states = g.parent_states AND t.state = g.state
  LEFT JOIN per_fold p ON p.fold = f.fold AND p.node = g.node AND p.parent_states = g.parent_states AND p.state = g.state),
probs AS (
  SELECT fold, node, parent_states, state,
         (n + 1.0 / (r * q)) / (sum(n) OVER (PARTITION BY fold, node, parent_states) + 1.0 / q) AS prob
  FROM train),
ll AS (
  SELECT m.fold, m.lake_id, m.year, sum(ln(p.prob)) AS ll
  FROM fam m JOIN probs p ON p.fold = m.fold AND p.node = m.node AND p.parent_states = m.parent_states AND p.state = m.state
  GROUP BY 1, 2, 3)
SELECT fold, count(*) AS n_test, -avg(ll) AS loss FROM ll GROUP BY fold
