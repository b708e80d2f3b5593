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
fam AS (
  SELECT 'pptn_es' AS node, '' AS parent_states, pptn_es AS state FROM labels WHERE pptn_es IS NOT NULL
  UNION ALL
  SELECT 'tp_es' AS node, 'pptn_es=' || pptn_es AS parent_states, tp_es AS state FROM labels WHERE tp_es IS NOT NULL AND pptn_es IS NOT NULL
  UNION ALL
  SELECT 'colour_es' AS node, 'pptn_es=' || pptn_es AS parent_states, colour_es AS state FROM labels WHERE colour_es IS NOT NULL AND pptn_es IS NOT NULL
  UNION ALL
  SELECT 'chla_es' AS node, 'colour_es=' || colour_es || ';' || 'tp_es=' || tp_es AS parent_states, chla_es AS state FROM labels WHERE chla_es IS NOT NULL AND colour_es IS NOT NULL AND tp_es IS NOT NULL
  UNION ALL
  SELECT 'tp_ls' AS node, 'tp_es=' || tp_es AS parent_states, tp_ls AS state FROM labels WHERE tp_ls IS NOT NULL AND tp_es IS NOT NULL
  UNION ALL
  SELECT 'chla_ls' AS node, 'temp_ls=' || temp_ls || ';' || 'tp_ls=' || tp_ls AS parent_states, chla_ls AS state FROM labels WHERE chla_ls IS NOT NULL AND temp_ls IS NOT NULL AND tp_ls IS NOT NULL
  UNION ALL
  SELECT 'temp_ls' AS node, '' AS parent_states, temp_ls AS state FROM labels WHERE temp_ls IS NOT NULL
  UNION ALL
  SELECT 'cyano_es' AS node, 'chla_es=' || chla_es AS parent_states, cyano_es AS state FROM labels WHERE cyano_es IS NOT NULL AND chla_es IS NOT NULL
  UNION ALL
  SELECT 'cyano_ls' AS node, 'chla_ls=' || chla_ls || ';' || 'cyano_es=' || cyano_es AS parent_states, cyano_ls AS state FROM labels WHERE cyano_ls IS NOT NULL AND chla_ls IS NOT NULL AND cyano_es IS NOT NULL),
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
counted AS (
  SELECT g.node, g.parent_states, g.state, g.r, g.q, CAST(count(f.node) AS BIGINT) AS n
  FROM grid g LEFT JOIN fam f ON f.node = g.node AND f.parent_states = g.parent_states AND f.state = g.state
  GROUP BY g.node, g.parent_states, g.state, g.r, g.q),
tot AS (SELECT *, sum(n) OVER (PARTITION BY node, parent_states) AS n_ij FROM counted),
cpt AS (
SELECT node, parent_states, state, (n + 1.0 / (r * q)) / (n_ij + 1.0 / q) AS prob FROM tot),
joint AS (SELECT j0.s AS pptn_es, j1.s AS tp_es, j2.s AS colour_es, j3.s AS chla_es, j4.s AS tp_ls, j5.s AS chla_ls, j6.s AS temp_ls, j7.s AS cyano_es, j8.s AS cyano_ls FROM lv_pptn_es j0, lv_tp_es j1, lv_colour_es j2, lv_chla_es j3, lv_tp_ls j4, lv_chla_ls j5, lv_temp_ls j6, lv_cyano_es j7, lv_cyano_ls j8),
pj AS (SELECT j.*, c0.prob * c1.prob * c2.prob * c3.prob * c4.prob * c5.prob * c6.prob * c7.prob * c8.prob AS p FROM joint j
  JOIN cpt c0 ON c0.node = 'pptn_es' AND c0.parent_states = '' AND c0.state = j.pptn_es
  JOIN cpt c1 ON c1.node = 'tp_es' AND c1.parent_states = 'pptn_es=' || j.pptn_es AND c1.state = j.tp_es
  JOIN cpt c2 ON c2.node = 'colour_es' AND c2.parent_states = 'pptn_es=' || j.pptn_es AND c2.state = j.colour_es
  JOIN cpt c3 ON c3.node = 'chla_es' AND c3.parent_states = 'colour_es=' || j.colour_es || ';' || 'tp_es=' || j.tp_es AND c3.state = j.chla_es
  JOIN cpt c4 ON c4.node = 'tp_ls' AND c4.parent_states = 'tp_es=' || j.tp_es AND c4.state = j.tp_ls
  JOIN cpt c5 ON c5.node = 'chla_ls' AND c5.parent_states = 'temp_ls=' || j.temp_ls || ';' || 'tp_ls=' || j.tp_ls AND c5.state = j.chla_ls
  JOIN cpt c6 ON c6.node = 'temp_ls' AND c6.parent_states = '' AND c6.state = j.temp_ls
  JOIN cpt c7 ON c7.node = 'cyano_es' AND c7.parent_states = 'chla_es=' || j.chla_es AND c7.state = j.cyano_es
  JOIN cpt c8 ON c8.node = 'cyano_ls' AND c8.parent_states = 'chla_ls=' || j.chla_ls || ';' || 'cyano_es=' || j.cyano_es AND c8.state = j.cyano_ls)
SELECT 'forward' AS query, tp_es AS evidence_state, sum(CASE WHEN cyano_ls = 'H' THEN p ELSE 0 END) / sum(p) AS probability
FROM pj GROUP BY tp_es
UNION ALL
SELECT 'backward', cyano_ls, sum(CASE WHEN tp_es = 'H' THEN p ELSE 0 END) / sum(p) FROM pj GROUP BY cyano_ls
