WITH yrs AS (
  SELECT station_id AS lake_id, unnest(generate_series(year(min(sample_date)), year(max(sample_date)))) AS year
  FROM chem_rows GROUP BY station_id),
summer AS (
  SELECT station_id AS lake_id, year(sample_date) + 1 AS year,
         avg(tp) AS tp_prev, avg(chla) AS chla_prev, avg(colour) AS colour_prev
  FROM chem_rows WHERE month(sample_date) BETWEEN 6 AND 8 GROUP BY 1, 2)
SELECT y.lake_id, CAST(y.year AS INTEGER) AS year, s.tp_prev, s.chla_prev, s.colour_prev,
       CASE WHEN s.tp_prev IS NULL THEN NULL WHEN s.tp_prev < 20 THEN 'HG' WHEN s.tp_prev < 39 THEN 'M' ELSE 'PB' END AS tp_status_prev,
       CASE WHEN s.chla_prev IS NULL THEN NULL WHEN s.chla_prev < 10.5 THEN 'HG' WHEN s.chla_prev < 20 THEN 'M' ELSE 'PB' END AS chla_status_prev
FROM yrs y LEFT JOIN summer s ON s.lake_id = y.lake_id AND s.year = y.year
