WITH summers AS (
  SELECT lake_id, year(season_end) AS year,
         max(tp) FILTER (season = 'summ') AS tp_es, max(tp) FILTER (season = 'aut') AS tp_ls,
         max(chla) FILTER (season = 'summ') AS chla_es, max(chla) FILTER (season = 'aut') AS chla_ls,
         max(colour) FILTER (season = 'summ') AS colour_es, max(colour) FILTER (season = 'aut') AS colour_ls,
         max(cyano_mm3_l) FILTER (season = 'summ') AS cyano_es, max(cyano_mm3_l) FILTER (season = 'aut') AS cyano_ls,
         max(pptn) FILTER (season = 'summ') AS pptn_es, max(temp) FILTER (season = 'aut') AS temp_ls
  FROM lake_seasons WHERE season IN ('summ', 'aut') GROUP BY 1, 2),
last_summers AS (
  SELECT lake_id, year(season_end) + 1 AS year, avg(tp) AS tp_prev, avg(chla) AS chla_prev,
         avg(colour) AS colour_prev, avg(cyano_mm3_l) AS cyano_prev
  FROM lake_seasons WHERE season IN ('summ', 'aut') GROUP BY 1, 2),
rain AS (
  SELECT lake_id, CASE WHEN month(day) >= 11 THEN year(day) + 1 ELSE year(day) END AS year,
         count(*) FILTER (pptn > 0) AS rain_days
  FROM panel WHERE month(day) >= 11 OR month(day) <= 4 GROUP BY 1, 2),
wind_bounds AS (
  SELECT lake_id, quantile_cont(wind, 0.4) AS q40, quantile_cont(wind, 0.6) AS q60 FROM panel GROUP BY 1),
wind_days AS (
  SELECT p.lake_id, year(p.day) AS year, count(*) FILTER (p.wind < b.q40 - 1e-9) AS calm_ls,
         count(*) FILTER (p.wind > b.q60 + 1e-9) AS windy_ls
  FROM panel p JOIN wind_bounds b ON b.lake_id = p.lake_id
  WHERE month(p.day) BETWEEN 8 AND 10 AND p.wind IS NOT NULL GROUP BY 1, 2),
cells AS (
  SELECT s.lake_id, CAST(s.year AS INTEGER) AS year, unnest([
      {'variable': 'tp_es', 'value': s.tp_es, 'bounds': [29.5, 39.0]},
      {'variable': 'tp_ls', 'value': s.tp_ls, 'bounds': [20.0, 29.5, 39.0]},
      {'variable': 'chla_es', 'value': s.chla_es, 'bounds': [10.5, 20.0]},
      {'variable': 'chla_ls', 'value': s.chla_ls, 'bounds': [10.5, 20.0]},
      {'variable': 'colour_es', 'value': s.colour_es, 'bounds': [27.9, 49.6]},
      {'variable': 'colour_ls', 'value': s.colour_ls, 'bounds': [27.9, 49.6]},
      {'variable': 'cyano_es', 'value': s.cyano_es, 'bounds': [1.0, 2.0]},
      {'variable': 'cyano_ls', 'value': s.cyano_ls, 'bounds': [1.0, 2.0]},
      {'variable': 'pptn_es', 'value': s.pptn_es, 'bounds': [220.0]},
      {'variable': 'temp_ls', 'value': s.temp_ls, 'bounds': [10.9]},
      {'variable': 'tp_prev', 'value': l.tp_prev, 'bounds': [26.4, 31.5]},
      {'variable': 'chla_prev', 'value': l.chla_prev, 'bounds': [16.8]},
      {'variable': 'colour_prev', 'value': l.colour_prev, 'bounds': [26.9, 36.5, 60.4]},
      {'variable': 'cyano_prev', 'value': l.cyano_prev, 'bounds': [0.531]},
      {'variable': 'rain_days_winter',
       'value': CAST(CASE WHEN w.winter_pptn IS NOT NULL THEN r.rain_days END AS DOUBLE), 'bounds': [144.0]},
      {'variable': 'calm_ls', 'value': CAST(d.calm_ls AS DOUBLE), 'bounds': [43.5]},
      {'variable': 'windy_ls', 'value': CAST(d.windy_ls AS DOUBLE), 'bounds': [33.5]}], recursive := true)
  FROM summers s
  LEFT JOIN last_summers l ON l.lake_id = s.lake_id AND l.year = s.year
  LEFT JOIN lake_winter w ON w.lake_id = s.lake_id AND w.year = s.year
  LEFT JOIN rain r ON r.lake_id = s.lake_id AND r.year = s.year
  LEFT JOIN wind_days d ON d.lake_id = s.lake_id AND d.year = s.year)
SELECT lake_id, year, variable, value,
       CASE WHEN value IS NOT NULL THEN
         CASE len(bounds) WHEN 1 THEN ['L', 'H'] WHEN 2 THEN ['L', 'M', 'H'] ELSE ['VL', 'L', 'M', 'H'] END
           [1 + len(list_filter(bounds, lambda b: b <= round(value, 9)))] END AS label
FROM cells
