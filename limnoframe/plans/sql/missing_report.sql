SELECT station_id, measure, CAST(count(*) - count(v) AS BIGINT) AS n_missing, CAST(count(v) AS BIGINT) AS n_present,
       (count(*) - count(v)) / count(*) AS share_missing
FROM (
  SELECT station_id, 'colour' AS measure, colour AS v FROM chem_rows UNION ALL
  SELECT station_id, 'chla', chla FROM chem_rows UNION ALL
  SELECT station_id, 'tp', tp FROM chem_rows UNION ALL
  SELECT station_id, 'ss_min', ss_min FROM chem_rows UNION ALL
  SELECT station_id, 'ss', ss FROM chem_rows UNION ALL
  SELECT station_id, 'toc', toc FROM chem_rows UNION ALL
  SELECT station_id, 'tdp', tdp FROM chem_rows) u
GROUP BY station_id, measure
