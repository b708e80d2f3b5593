SELECT variable, status, count(*) AS n FROM (
  SELECT 'tp' AS variable, CASE WHEN tp < 20 THEN 'HG' WHEN tp < 39 THEN 'M' ELSE 'PB' END AS status FROM lake_seasons WHERE tp IS NOT NULL
  UNION ALL
  SELECT 'chla', CASE WHEN chla < 10.5 THEN 'HG' WHEN chla < 20 THEN 'M' ELSE 'PB' END FROM lake_seasons WHERE chla IS NOT NULL
  UNION ALL
  SELECT 'cyano', CASE WHEN cyano_mm3_l < 1 THEN 'HG' WHEN cyano_mm3_l < 2 THEN 'M' ELSE 'PB' END FROM lake_seasons WHERE cyano_mm3_l IS NOT NULL) u
GROUP BY variable, status
