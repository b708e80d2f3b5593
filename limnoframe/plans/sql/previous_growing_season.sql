WITH yrs AS (
  SELECT lake_id, unnest(generate_series(year(min(season_end)), year(max(season_end)))) AS year
  FROM lake_seasons GROUP BY lake_id),
g AS (
  SELECT lake_id, year(season_end) + 1 AS year, avg(tp) AS tp_prev, avg(chla) AS chla_prev,
         avg(colour) AS colour_prev, avg(cyano_mm3_l) AS cyano_prev
  FROM lake_seasons WHERE season IN ('summ', 'aut') GROUP BY 1, 2)
SELECT y.lake_id, CAST(y.year AS INTEGER) AS year, g.tp_prev, g.chla_prev, g.colour_prev, g.cyano_prev
FROM yrs y LEFT JOIN g ON g.lake_id = y.lake_id AND g.year = y.year
